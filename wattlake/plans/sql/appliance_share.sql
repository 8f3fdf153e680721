WITH {readings}, {energy},
amap AS (SELECT site_id, entity_id, arg_min(appliance, clamp) AS appliance FROM circuits GROUP BY ALL),
a AS (SELECT e.site_id, m.appliance, sum(e.kwh) AS kwh FROM energy e LEFT JOIN amap m USING (site_id, entity_id)
      WHERE e.source = 'circuits' GROUP BY ALL)
SELECT site_id, appliance, kwh,
  CASE WHEN sum(kwh) OVER (PARTITION BY site_id) = 0 THEN NULL ELSE 100 * kwh / sum(kwh) OVER (PARTITION BY site_id) END AS share_pct
FROM a
