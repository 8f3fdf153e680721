WITH {readings}
SELECT site_id, entity_id, state, last_changed, file_name, source, landed_at,
  try_strptime(substr(file_name, 1, 10), '%Y-%m-%d')::DATE AS date, entity_id AS sensor
FROM cur WHERE try_strptime(substr(file_name, 1, 10), '%Y-%m-%d')::DATE BETWEEN DATE '2024-11-01' AND DATE '2024-11-07'
