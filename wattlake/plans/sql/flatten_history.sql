WITH {history}
SELECT request_id, site_id, entity_id, state, last_changed FROM flat
