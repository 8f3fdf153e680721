WITH {changes}
SELECT event_id, site_id, encode(json_object('entity_id', entity_id, 'state', state, 'last_changed', last_changed)) AS value
FROM changes
