WITH {readings},
seq AS (
  SELECT t.site_id, t.entity_id, coalesce(s.tz, 'UTC') AS tz, ts, watts, lead(ts) OVER w AS next_ts,
    sum(CASE WHEN coalesce(watts > 0, false) THEN 0 ELSE 1 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM typed t LEFT JOIN sites s USING (site_id) WHERE source = 'circuits' AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY t.site_id, t.entity_id ORDER BY ts, state ASC NULLS FIRST)
),
ended AS (SELECT site_id, entity_id, run FROM seq WHERE coalesce(watts > 0, false) GROUP BY ALL HAVING bool_and(next_ts IS NOT NULL)),
quarters AS (
  SELECT s.*, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, ts), next_ts - INTERVAL 1 MICROSECOND, INTERVAL 15 MINUTE)) AS q
  FROM seq s JOIN ended USING (site_id, entity_id, run) WHERE coalesce(watts > 0, false) AND next_ts > ts
),
parts AS (
  SELECT site_id, entity_id, run, tz, q,
    sum(watts * (epoch_us(least(next_ts, q + INTERVAL 15 MINUTE)) - epoch_us(greatest(ts, q))) / 3.6e12) AS kwh
  FROM quarters GROUP BY ALL
),
moved AS (
  SELECT p.site_id, p.entity_id, p.run, k, sum(p.kwh) AS kwh,
    CASE WHEN count(*) = count(t.price_per_kwh) THEN sum(p.kwh * t.price_per_kwh) END AS cost
  FROM parts p, range(24) r(k)
  LEFT JOIN (SELECT * FROM tariffs WHERE NOT isnan(price_per_kwh)) t ON t.site_id = p.site_id AND t.hour = hour(timezone(p.tz, p.q + to_hours(CAST(k AS INTEGER))))
  GROUP BY ALL
),
runs AS (SELECT site_id, entity_id, run, min(kwh) FILTER (WHERE k = 0) AS kwh, min(cost) FILTER (WHERE k = 0) AS cost, min(cost) AS best_cost
         FROM moved GROUP BY ALL),
amap AS (SELECT site_id, entity_id, arg_min(appliance, clamp) AS appliance FROM circuits GROUP BY ALL)
SELECT r.site_id, m.appliance, count(*) AS runs, sum(kwh) AS kwh, sum(cost) AS cost, sum(best_cost) AS best_cost
FROM runs r LEFT JOIN amap m USING (site_id, entity_id) WHERE cost IS NOT NULL AND kwh > 0 GROUP BY ALL
