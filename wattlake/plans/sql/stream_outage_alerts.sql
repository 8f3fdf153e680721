WITH {changes},
t AS (SELECT DISTINCT site_id, time_fired FROM changes),
p AS (SELECT site_id, lag(time_fired) OVER (PARTITION BY site_id ORDER BY time_fired) AS last_seen,
        time_fired AS resumed_at FROM t)
SELECT site_id, last_seen, last_seen + INTERVAL 15 MINUTE AS alert_at, resumed_at FROM p
WHERE last_seen IS NOT NULL AND epoch_us(resumed_at) - epoch_us(last_seen) > 900000000
