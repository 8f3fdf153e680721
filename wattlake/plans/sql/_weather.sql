usage AS (
  SELECT site_id, date, coalesce(sum(kwh) FILTER (WHERE source = 'meter'), sum(kwh) FILTER (WHERE source = 'circuits')) AS kwh
  FROM energy GROUP BY site_id, date
),
temps AS (
  SELECT w.site_id, CAST(timezone(coalesce(s.tz, 'UTC'), w.hour) AS DATE) AS date, avg(w.temp_c) AS mean_temp_c
  FROM (SELECT DISTINCT * FROM weather WHERE temp_c IS NOT NULL AND NOT isnan(temp_c)) w LEFT JOIN sites s USING (site_id) GROUP BY ALL
),
both_known AS (SELECT u.site_id, u.date, u.kwh, t.mean_temp_c FROM usage u JOIN temps t USING (site_id, date))
