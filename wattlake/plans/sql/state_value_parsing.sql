SELECT state,
  CASE WHEN regexp_full_match(state, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(state AS DOUBLE) END AS watts,
  CASE WHEN state IS NULL OR state IN ('', 'unknown', 'unavailable') THEN 'sentinel'
       WHEN regexp_full_match(state, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND try_cast(state AS DOUBLE) IS NOT NULL THEN 'number'
       ELSE 'junk' END AS kind,
  count(*) AS rows
FROM readings_raw GROUP BY state
