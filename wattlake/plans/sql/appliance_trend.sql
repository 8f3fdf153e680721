WITH {readings},
seq AS (
  SELECT site_id, entity_id, ts, watts,
    lead(ts) OVER (PARTITION BY site_id, entity_id ORDER BY ts, state ASC NULLS FIRST) AS next_ts
  FROM typed WHERE source = 'circuits' AND ts IS NOT NULL
),
holds AS (SELECT * FROM seq WHERE watts IS NOT NULL AND next_ts IS NOT NULL AND next_ts > ts),
hours AS (SELECT h.*, unnest(generate_series(date_trunc('hour', ts), date_trunc('hour', next_ts - INTERVAL 1 MICROSECOND),
                                             INTERVAL 1 HOUR)) AS window_start FROM holds h),
pieces AS (SELECT site_id, entity_id, window_start, watts,
             (epoch_us(least(next_ts, window_start + INTERVAL 1 HOUR)) - epoch_us(greatest(ts, window_start))) / 1000000.0 AS sec
           FROM hours),
per AS (SELECT site_id, entity_id, window_start, sum(watts * sec / 3600000.0) AS e, sum(sec) AS c
        FROM pieces WHERE sec > 0 GROUP BY ALL HAVING sum(sec) > 0),
amap AS (SELECT site_id, entity_id, arg_min(appliance, clamp) AS appliance FROM circuits GROUP BY ALL)
SELECT p.site_id, m.appliance, p.window_start, sum(p.e * 3600000.0 / p.c) AS watts, count(*) AS circuits
FROM per p LEFT JOIN amap m USING (site_id, entity_id) GROUP BY ALL
