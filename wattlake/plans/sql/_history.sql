replies AS (
  SELECT request_id, site_id, entity_id AS asked_entity, start_time, fetched_at,
    CASE WHEN coalesce(json_valid(body), false) THEN body END AS j
  FROM history_responses
),
shaped AS (
  SELECT *, json_type(j) = 'ARRAY' AND coalesce(list_bool_and(list_transform(
      CAST(json_extract(j, '$[*]') AS VARCHAR[]), lambda x: json_type(x) = 'ARRAY')), true) AS arrays_ok
  FROM replies WHERE j IS NOT NULL
),
inner_lists AS (
  SELECT request_id, site_id, asked_entity, start_time, fetched_at, unnest(CAST(json_extract(j, '$[*]') AS VARCHAR[])) AS lst
  FROM shaped WHERE arrays_ok
),
objs AS (
  SELECT request_id, site_id, asked_entity, start_time, fetched_at, unnest(CAST(json_extract(lst, '$[*]') AS VARCHAR[])) AS o
  FROM inner_lists
),
bad AS (SELECT DISTINCT request_id FROM objs WHERE json_type(o) <> 'OBJECT'),
usable AS (
  SELECT request_id, site_id, asked_entity, start_time, fetched_at FROM shaped
  WHERE arrays_ok AND request_id NOT IN (SELECT request_id FROM bad)
),
flat AS (
  SELECT request_id, site_id, asked_entity, start_time, fetched_at,
    CASE WHEN json_type(o, '$.entity_id') = 'VARCHAR' THEN json_extract_string(o, '$.entity_id') END AS entity_id,
    CASE WHEN json_type(o, '$.state') = 'VARCHAR' THEN json_extract_string(o, '$.state') END AS state,
    CASE WHEN json_type(o, '$.last_changed') = 'VARCHAR' THEN json_extract_string(o, '$.last_changed') END AS last_changed
  FROM objs WHERE request_id NOT IN (SELECT request_id FROM bad)
),
latest AS (
  SELECT site_id, asked_entity, start_time, arg_max(request_id, (fetched_at, request_id)) AS request_id
  FROM usable GROUP BY ALL
),
slices AS (
  SELECT f.site_id, f.entity_id, CAST(timezone('UTC', f.start_time) AS DATE) AS date, f.state, f.last_changed,
    f.request_id, f.fetched_at
  FROM flat f JOIN latest l USING (request_id)
  WHERE f.entity_id = f.asked_entity
    AND CASE WHEN regexp_full_match(f.last_changed,
          '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
        THEN try_cast(f.last_changed AS TIMESTAMPTZ) END >= f.start_time
    AND CASE WHEN regexp_full_match(f.last_changed,
          '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
        THEN try_cast(f.last_changed AS TIMESTAMPTZ) END < f.start_time + INTERVAL 1 DAY
)
