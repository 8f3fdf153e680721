WITH {history}
SELECT s.site_id, s.entity_id, s.state, s.last_changed,
  CASE WHEN s.entity_id = si.meter_entity_id
    THEN strftime(s.date, '%Y-%m-%d') || '_sensor.' || regexp_replace(s.entity_id, '^sensor\.', '') || '.csv'
    ELSE strftime(s.date, '%Y-%m-%d') || '_' || regexp_replace(s.entity_id, '^sensor\.', '') || '.csv' END AS file_name,
  CASE WHEN s.entity_id = si.meter_entity_id THEN 'meter' ELSE 'circuits' END AS source, s.date
FROM slices s LEFT JOIN sites si USING (site_id)
