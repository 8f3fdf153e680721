WITH g AS (SELECT site_id, file_name, count(DISTINCT landed_at) AS landings, max(landed_at) AS last_landed,
             min(landed_at) AS first_landed FROM readings_raw GROUP BY ALL),
c AS (SELECT r.site_id, r.file_name, count(*) AS current_rows FROM readings_raw r JOIN g USING (site_id, file_name)
      WHERE r.landed_at = g.last_landed GROUP BY ALL),
d AS (SELECT site_id, file_name, count(*) AS distinct_rows FROM
        (SELECT DISTINCT r.* FROM readings_raw r JOIN g USING (site_id, file_name) WHERE r.landed_at = g.last_landed)
      GROUP BY ALL)
SELECT g.site_id, g.file_name, g.landings, c.current_rows, c.current_rows - d.distinct_rows AS repeated_rows,
  g.first_landed, g.last_landed
FROM g JOIN c USING (site_id, file_name) JOIN d USING (site_id, file_name)
WHERE g.landings > 1 OR c.current_rows - d.distinct_rows > 0
