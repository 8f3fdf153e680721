metered AS (SELECT site_id, date, bool_or(source = 'meter') AS metered FROM energy GROUP BY ALL),
counted AS (
  SELECT e.*, coalesce(s.tz, 'UTC') AS tz FROM energy e JOIN metered m USING (site_id, date) LEFT JOIN sites s USING (site_id)
  WHERE e.source = CASE WHEN m.metered THEN 'meter' ELSE 'circuits' END
),
quarters AS (
  SELECT c.*, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, start_ts), end_ts - INTERVAL 1 MICROSECOND, INTERVAL 15 MINUTE)) AS q
  FROM counted c
),
parts AS (
  SELECT site_id, date, tz, q, CAST(hour(timezone(tz, q)) AS INTEGER) AS hour,
    watts * (epoch_us(least(end_ts, q + INTERVAL 15 MINUTE)) - epoch_us(greatest(start_ts, q))) / 3.6e12 AS kwh
  FROM quarters
),
priced AS (
  SELECT p.*, CASE WHEN isnan(t.price_per_kwh) THEN NULL ELSE t.price_per_kwh END AS price
  FROM parts p LEFT JOIN tariffs t ON t.site_id = p.site_id AND t.hour = p.hour
)
