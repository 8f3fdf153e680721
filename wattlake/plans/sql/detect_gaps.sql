WITH {readings},
v AS (SELECT DISTINCT site_id, ts FROM typed
      WHERE ts IS NOT NULL AND state IS NOT NULL AND state NOT IN ('', 'unknown', 'unavailable')),
p AS (SELECT site_id, lag(ts) OVER (PARTITION BY site_id ORDER BY ts) AS gap_start, ts AS gap_end FROM v)
SELECT site_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 900000000
