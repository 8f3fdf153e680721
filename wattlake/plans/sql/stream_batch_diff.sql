WITH {readings}, {decoded},
e AS (SELECT DISTINCT site_id, entity_id, ts FROM typed
      WHERE ts IS NOT NULL AND state IS NOT NULL AND state NOT IN ('', 'unknown', 'unavailable')),
s AS (SELECT DISTINCT site_id, entity_id, ts FROM decoded_ts
      WHERE NOT corrupt AND ts IS NOT NULL AND state IS NOT NULL AND state NOT IN ('', 'unknown', 'unavailable')),
j AS (SELECT coalesce(e.site_id, s.site_id) AS site_id, coalesce(e.entity_id, s.entity_id) AS entity_id,
        coalesce(e.ts, s.ts) AS ts, e.ts IS NOT NULL AS in_e, s.ts IS NOT NULL AS in_s
      FROM e FULL JOIN s ON e.site_id = s.site_id AND e.entity_id = s.entity_id AND e.ts = s.ts)
SELECT site_id, entity_id, CAST(timezone('UTC', ts) AS DATE) AS date,
  count(*) FILTER (WHERE in_e) AS exported, count(*) FILTER (WHERE in_s) AS streamed,
  count(*) FILTER (WHERE in_e AND in_s) AS both, count(*) FILTER (WHERE in_e AND NOT in_s) AS only_exported,
  count(*) FILTER (WHERE in_s AND NOT in_e) AS only_streamed
FROM j GROUP BY ALL
