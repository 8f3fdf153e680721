WITH {readings}
SELECT site_id, entity_id, source, file_name, ts, state, watts, source_date FROM typed
