WITH {readings}, {energy}, {weather},
b AS (SELECT site_id, count(*) AS n, covar_pop(kwh, mean_temp_c) / nullif(var_pop(mean_temp_c), 0) AS slope, avg(kwh) AS k, avg(mean_temp_c) AS t,
        min(mean_temp_c) < max(mean_temp_c) AS varied
      FROM both_known WHERE date BETWEEN DATE '2024-10-01' AND DATE '2024-10-31' GROUP BY site_id),
a AS (SELECT f.site_id, count(*) AS n, sum(f.kwh) AS actual, sum(b.k + b.slope * (f.mean_temp_c - b.t)) AS line
      FROM both_known f JOIN b USING (site_id) WHERE f.date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30' GROUP BY f.site_id),
e AS (SELECT b.site_id, b.n AS before_days, a.n AS after_days, a.actual AS actual_kwh, CASE WHEN b.varied THEN a.line END AS expected_kwh
      FROM b JOIN a USING (site_id))
SELECT *, expected_kwh - actual_kwh AS saved_kwh,
  CASE WHEN expected_kwh > 0 THEN 100 * (expected_kwh - actual_kwh) / expected_kwh END AS saved_pct
FROM e
