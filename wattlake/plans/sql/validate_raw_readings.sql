WITH {readings}
SELECT DISTINCT site_id, entity_id, ts, state, watts FROM typed WHERE ts IS NOT NULL AND watts IS NOT NULL
