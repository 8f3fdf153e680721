rollup AS (
  SELECT site_id, entity_id, window_start, CAST(CASE WHEN count(watts) = 0 THEN NULL ELSE sign(CAST(sum(CAST(watts AS DECIMAL(38,10))) * 10000000000 AS HUGEINT)) * ((2 * abs(CAST(sum(CAST(watts AS DECIMAL(38,10))) * 10000000000 AS HUGEINT)) * 100 + count(watts) * 10000000000) // (2 * count(watts) * 10000000000)) / 100.0 END AS DOUBLE) AS average_state,
    strftime(timezone('UTC', window_start), '%Y-%m-%d') AS date
  FROM (SELECT site_id, entity_id, to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start, watts
        FROM typed WHERE source = 'meter' AND ts IS NOT NULL) b
  GROUP BY site_id, entity_id, window_start
),
local_rollup AS (
  SELECT r.*, CAST(timezone(coalesce(s.tz, 'UTC'), r.window_start) AS DATE) AS local_date
  FROM rollup r LEFT JOIN sites s USING (site_id) WHERE r.average_state IS NOT NULL
)
