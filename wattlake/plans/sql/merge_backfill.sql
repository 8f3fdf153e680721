WITH {readings}, {decoded},
u AS (
  SELECT site_id, entity_id, ts, state, watts, 'exported' AS origin FROM typed
  UNION ALL
  SELECT site_id, entity_id, ts, state,
    CASE WHEN regexp_full_match(state, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(state AS DOUBLE) END,
    'streamed' FROM decoded_ts WHERE NOT corrupt
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY site_id, entity_id, ts
      ORDER BY CASE WHEN origin = 'streamed' THEN 0 ELSE 1 END, state ASC NULLS LAST) AS rn
  FROM u WHERE ts IS NOT NULL
)
SELECT site_id, entity_id, ts, state, watts, origin FROM r WHERE rn = 1
