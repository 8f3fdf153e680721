WITH {readings}, {decoded}
SELECT site_id, entity_id, ts, state, watts, 'exported' AS origin FROM typed
UNION ALL
SELECT site_id, entity_id, ts, state,
  CASE WHEN regexp_full_match(state, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(state AS DOUBLE) END AS watts,
  'streamed' AS origin
FROM decoded_ts WHERE NOT corrupt
