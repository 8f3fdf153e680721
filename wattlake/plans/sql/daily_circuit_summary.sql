WITH {readings}, {energy},
r AS (SELECT t.site_id, t.entity_id, CAST(timezone(coalesce(s.tz, 'UTC'), t.ts) AS DATE) AS date,
        count(t.watts) AS readings, min(t.watts) AS min_watts, max(t.watts) AS max_watts
      FROM typed t LEFT JOIN sites s USING (site_id) WHERE t.source = 'circuits' AND t.ts IS NOT NULL GROUP BY ALL),
e AS (SELECT site_id, entity_id, date, sum(kwh) AS kwh, sum(seconds) AS covered_seconds
      FROM energy WHERE source = 'circuits' GROUP BY ALL)
SELECT coalesce(r.site_id, e.site_id) AS site_id, coalesce(r.entity_id, e.entity_id) AS entity_id,
  coalesce(r.date, e.date) AS date, coalesce(r.readings, 0) AS readings, r.min_watts, r.max_watts,
  coalesce(e.kwh, 0.0) AS kwh, coalesce(e.covered_seconds, 0.0) AS covered_seconds
FROM r FULL JOIN e ON r.site_id = e.site_id AND r.entity_id = e.entity_id AND r.date = e.date
