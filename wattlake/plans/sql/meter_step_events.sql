WITH {readings},
s AS (SELECT site_id, entity_id, ts, watts,
        lag(watts) OVER (PARTITION BY site_id, entity_id ORDER BY ts, state ASC NULLS FIRST) AS prev_watts
      FROM typed WHERE source = 'meter' AND ts IS NOT NULL AND watts IS NOT NULL)
SELECT site_id, entity_id, ts, prev_watts, watts, watts - prev_watts AS delta,
  CASE WHEN watts - prev_watts > 0 THEN 'up' ELSE 'down' END AS direction
FROM s WHERE prev_watts IS NOT NULL AND abs(watts - prev_watts) >= 500
