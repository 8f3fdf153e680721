WITH {history},
named AS (
  SELECT s.*, CASE WHEN s.entity_id = si.meter_entity_id
      THEN strftime(s.date, '%Y-%m-%d') || '_sensor.' || regexp_replace(s.entity_id, '^sensor\.', '') || '.csv'
      ELSE strftime(s.date, '%Y-%m-%d') || '_' || regexp_replace(s.entity_id, '^sensor\.', '') || '.csv' END AS file_name
  FROM slices s LEFT JOIN sites si USING (site_id)
)
SELECT site_id, entity_id, date, file_name, count(*) AS rows FROM named GROUP BY ALL
