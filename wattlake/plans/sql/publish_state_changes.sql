WITH {changes}
SELECT DISTINCT event_id, site_id, encode(json_object('entity_id', entity_id, 'state', state, 'last_changed', last_changed)) AS value
FROM changes WHERE epoch_us(sent_at) - epoch_us(time_fired) < 36000000
