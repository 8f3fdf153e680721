WITH {readings}, {energy}, {priced},
periods AS (
  SELECT site_id, 'day' AS period, date AS start, kwh, price FROM priced
  UNION ALL SELECT site_id, 'month', CAST(date_trunc('month', date) AS DATE), kwh, price FROM priced
)
SELECT site_id, period, start, sum(kwh) AS kwh, sum(kwh * price) AS cost, coalesce(sum(kwh) FILTER (WHERE price IS NULL), 0) AS unpriced_kwh
FROM periods GROUP BY ALL
