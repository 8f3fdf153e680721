WITH {readings}, {energy},
d AS (SELECT site_id, date, coalesce(sum(kwh) FILTER (WHERE source = 'meter'), sum(kwh) FILTER (WHERE source = 'circuits')) AS kwh
      FROM energy GROUP BY ALL),
m AS (SELECT site_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(kwh) AS kwh, count(*) AS observed_days FROM d GROUP BY ALL)
SELECT site_id, month, kwh, observed_days, avg(kwh) OVER (PARTITION BY site_id) AS site_mean_kwh FROM m
