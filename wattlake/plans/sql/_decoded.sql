msg AS (
  SELECT message_id, site_id, enqueued_at, try(decode(value)) AS raw FROM wire_messages
),
valid AS (
  SELECT message_id, site_id, enqueued_at, CASE WHEN coalesce(json_valid(raw), false) THEN raw END AS txt FROM msg
),
parsed AS (
  SELECT *, coalesce(json_type(txt) = 'OBJECT' AND json_type(txt, '$.entity_id') = 'VARCHAR', false) AS ok
  FROM valid
),
decoded AS (
  SELECT message_id, site_id, enqueued_at,
    CASE WHEN ok THEN json_extract_string(txt, '$.entity_id') END AS entity_id,
    CASE WHEN NOT ok THEN NULL
         WHEN json_type(txt, '$.state') = 'VARCHAR' THEN json_extract_string(txt, '$.state')
         WHEN json_type(txt, '$.state') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           THEN coalesce(nullif(regexp_extract(txt, '"state"\s*:\s*(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*[,}]', 1), ''),
                         json_extract(txt, '$.state')::VARCHAR) END AS state,
    CASE WHEN ok AND json_type(txt, '$.last_changed') = 'VARCHAR' THEN json_extract_string(txt, '$.last_changed') END AS last_changed,
    NOT ok AS corrupt
  FROM parsed
),
decoded_ts AS (
  SELECT message_id, site_id, enqueued_at, entity_id, state, last_changed,
    CASE WHEN regexp_full_match(last_changed,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
      THEN try_cast(last_changed AS TIMESTAMPTZ) END AS ts,
    corrupt
  FROM decoded
)
