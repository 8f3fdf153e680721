WITH {readings},
l AS (SELECT site_id, entity_id, count(*) AS clamps FROM circuits GROUP BY ALL),
s AS (SELECT site_id, entity_id, count(*) AS rows FROM cur WHERE source = 'circuits' GROUP BY ALL)
SELECT coalesce(l.site_id, s.site_id) AS site_id, coalesce(l.entity_id, s.entity_id) AS entity_id,
  l.clamps IS NOT NULL AS listed, coalesce(l.clamps, 0) AS clamps, coalesce(s.rows, 0) AS rows,
  CASE WHEN l.clamps IS NOT NULL AND coalesce(s.rows, 0) > 0 THEN 'ok' WHEN l.clamps IS NOT NULL THEN 'silent'
       ELSE 'unlisted' END AS status
FROM l FULL JOIN s ON l.site_id = s.site_id AND l.entity_id = s.entity_id
