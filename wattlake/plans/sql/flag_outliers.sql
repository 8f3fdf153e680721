WITH {readings},
r AS (SELECT site_id, entity_id, ts, watts FROM typed WHERE ts IS NOT NULL AND watts IS NOT NULL),
q AS (SELECT site_id, entity_id, quantile_cont(watts, 0.25) AS q1, quantile_cont(watts, 0.75) AS q3
      FROM r WHERE watts <> 0 GROUP BY ALL)
SELECT r.site_id, r.entity_id, r.ts, r.watts, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
  coalesce(r.watts <> 0 AND (r.watts < q1 - 1.5 * (q3 - q1) OR r.watts > q3 + 1.5 * (q3 - q1)), false) AS is_outlier
FROM r LEFT JOIN q USING (site_id, entity_id)
