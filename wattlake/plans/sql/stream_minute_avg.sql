WITH {decoded},
v AS (SELECT DISTINCT message_id, site_id, entity_id, ts, state,
        CASE WHEN regexp_full_match(state, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(state AS DOUBLE) END AS watts
      FROM decoded_ts
      WHERE NOT corrupt AND ts IS NOT NULL AND state IS NOT NULL AND state NOT IN ('', 'unknown', 'unavailable')),
b AS (SELECT site_id, entity_id, to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start, watts FROM v)
SELECT site_id, entity_id, window_start,
  CAST(CASE WHEN count(watts) = 0 THEN NULL ELSE sign(CAST(sum(CAST(watts AS DECIMAL(38,10))) * 10000000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(watts AS DECIMAL(38,10))) * 10000000000 AS HUGEINT)) * 100 + count(watts) * 10000000000) // (2 * count(watts) * 10000000000)) / 100.0 END AS DOUBLE) AS average_state
FROM b GROUP BY ALL
HAVING window_start + INTERVAL 1 MINUTE <= (SELECT max(ts) FROM v) - INTERVAL 36 SECOND
