WITH {readings},
v AS (SELECT * FROM typed WHERE ts IS NOT NULL AND state IS NOT NULL AND state NOT IN ('', 'unknown', 'unavailable'))
SELECT site_id, entity_id, arg_max(ts, (ts, state)) AS ts, arg_max(state, (ts, state)) AS state,
  arg_max(watts, (ts, state)) AS watts
FROM v GROUP BY site_id, entity_id
