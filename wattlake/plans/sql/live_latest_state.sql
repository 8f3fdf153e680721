WITH {changes}
SELECT site_id, entity_id, arg_max(time_fired, (time_fired, event_id)) AS time_fired,
  arg_max(state, (time_fired, event_id)) AS state, arg_max(last_changed, (time_fired, event_id)) AS last_changed,
  max_by(event_id, (time_fired, event_id)) AS event_id
FROM changes GROUP BY site_id, entity_id
