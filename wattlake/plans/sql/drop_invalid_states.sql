WITH {readings}
SELECT site_id, entity_id, state, last_changed, file_name, source, landed_at FROM cur
WHERE state IS NOT NULL AND state NOT IN ('', 'unknown', 'unavailable')
