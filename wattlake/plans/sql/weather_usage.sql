WITH {readings}, {energy}, {weather},
fit AS (
  SELECT site_id, count(*) AS days, min(mean_temp_c) < max(mean_temp_c) AS varied, min(kwh) < max(kwh) AS moved,
    covar_pop(kwh, mean_temp_c) AS c, var_pop(mean_temp_c) AS vt, var_pop(kwh) AS vk
  FROM both_known GROUP BY site_id
)
SELECT u.site_id, u.date, u.kwh, b.mean_temp_c, coalesce(f.days, 0) AS days,
  CASE WHEN f.varied AND f.moved THEN f.c / sqrt(f.vt * f.vk) END AS correlation, CASE WHEN f.varied THEN f.c / f.vt END AS slope
FROM usage u LEFT JOIN both_known b USING (site_id, date) LEFT JOIN fit f ON f.site_id = u.site_id
