WITH {readings}, {energy}, {rollup},
amap AS (SELECT site_id, entity_id, arg_min(appliance, clamp) AS appliance FROM circuits GROUP BY ALL),
p AS (SELECT site_id, local_date AS date, max(average_state) AS peak_watts,
        arg_min(window_start, (-average_state, window_start)) AS peak_time FROM local_rollup GROUP BY ALL),
running AS (
  SELECT p.*, m.appliance, e.watts * (epoch_us(least(e.end_ts, peak_time + INTERVAL 1 MINUTE)) - epoch_us(greatest(e.start_ts, peak_time))) / 6e7 AS load
  FROM p JOIN energy e ON e.site_id = p.site_id AND e.source = 'circuits' AND e.start_ts < peak_time + INTERVAL 1 MINUTE AND e.end_ts > peak_time
  LEFT JOIN amap m ON m.site_id = e.site_id AND m.entity_id = e.entity_id
)
SELECT site_id, date, appliance, peak_time, peak_watts, sum(load) AS watts,
  CASE WHEN peak_watts <> 0 THEN 100 * sum(load) / peak_watts END AS share_pct
FROM running GROUP BY site_id, date, appliance, peak_time, peak_watts
