WITH {readings}, {rollup},
l AS (SELECT r.site_id, timezone(s.tz, r.window_start) AS lt, r.average_state
      FROM rollup r JOIN sites s USING (site_id) WHERE r.average_state IS NOT NULL)
SELECT site_id, CASE WHEN dayofweek(lt) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
  CAST(hour(lt) AS INTEGER) AS hour, avg(average_state) AS mean_watts, count(*) AS buckets
FROM l GROUP BY ALL
