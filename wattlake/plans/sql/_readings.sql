cur AS (
  SELECT r.* FROM readings_raw r
  JOIN (SELECT site_id, file_name, max(landed_at) AS landed_at FROM readings_raw GROUP BY site_id, file_name) m
    ON r.site_id = m.site_id AND r.file_name = m.file_name AND r.landed_at = m.landed_at
),
typed AS (
  SELECT site_id, entity_id, source, file_name,
    CASE WHEN regexp_full_match(last_changed,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
      THEN try_cast(last_changed AS TIMESTAMPTZ) END AS ts,
    state,
    CASE WHEN regexp_full_match(state, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
      THEN try_cast(state AS DOUBLE) END AS watts,
    CASE WHEN length(last_changed) >= 10 THEN substr(last_changed, 1, 10) END AS source_date
  FROM cur
)
