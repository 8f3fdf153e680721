WITH {history}
SELECT site_id, entity_id, date, state, last_changed, request_id FROM slices
