WITH {readings},
reps AS (SELECT site_id, entity_id, sum(n - 1) AS repeats FROM
         (SELECT site_id, entity_id, count(*) AS n FROM cur
          GROUP BY site_id, entity_id, state, last_changed, file_name, source, landed_at) GROUP BY ALL)
SELECT t.site_id, t.entity_id, count(*) AS rows, count(*) FILTER (WHERE ts IS NULL) AS bad_ts,
  count(*) FILTER (WHERE state IS NULL OR state IN ('', 'unknown', 'unavailable')) AS sentinels,
  count(*) FILTER (WHERE NOT (state IS NULL OR state IN ('', 'unknown', 'unavailable')) AND watts IS NULL) AS non_numeric,
  count(*) FILTER (WHERE watts < 0) AS negatives, any_value(coalesce(r.repeats, 0)) AS repeats,
  min(ts) AS first_ts, max(ts) AS last_ts
FROM typed t LEFT JOIN reps r USING (site_id, entity_id) GROUP BY t.site_id, t.entity_id
