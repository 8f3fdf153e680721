WITH {readings}, {energy},
d AS (SELECT site_id, date, coalesce(sum(kwh) FILTER (WHERE source = 'meter'), sum(kwh) FILTER (WHERE source = 'circuits')) AS kwh
      FROM energy GROUP BY ALL),
m AS (SELECT site_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(kwh) AS kwh FROM d GROUP BY ALL),
p AS (SELECT site_id, avg(kwh) FILTER (WHERE month BETWEEN DATE '2024-10-01' AND DATE '2024-10-01') AS before_kwh,
        avg(kwh) FILTER (WHERE month BETWEEN DATE '2024-11-01' AND DATE '2024-11-01') AS after_kwh FROM m GROUP BY ALL)
SELECT site_id, before_kwh, after_kwh,
  CASE WHEN before_kwh IS NULL OR after_kwh IS NULL OR before_kwh = 0 THEN NULL
       ELSE 100 * (after_kwh - before_kwh) / before_kwh END AS change_pct
FROM p
