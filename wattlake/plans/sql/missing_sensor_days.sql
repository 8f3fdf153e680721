WITH {readings},
expected AS (SELECT DISTINCT site_id, entity_id FROM circuits
             UNION SELECT site_id, meter_entity_id FROM sites WHERE meter_entity_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-10-01', DATE '2024-11-30', INTERVAL 1 DAY)) AS DATE) AS date),
present AS (SELECT DISTINCT site_id, entity_id, try_strptime(substr(file_name, 1, 10), '%Y-%m-%d')::DATE AS date FROM cur)
SELECT e.site_id, e.entity_id, d.date FROM expected e, days d
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.site_id = e.site_id AND p.entity_id = e.entity_id AND p.date = d.date)
