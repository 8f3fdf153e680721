SELECT entity_id, replace(regexp_replace(entity_id, '^sensor\.', ''), '_power_minute_average', '') AS short_name
FROM (SELECT entity_id FROM circuits UNION SELECT entity_id FROM readings_raw) WHERE entity_id IS NOT NULL
