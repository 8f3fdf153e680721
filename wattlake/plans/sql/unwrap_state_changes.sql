SELECT event_id, site_id, time_fired, sent_at, new_state.entity_id AS entity_id, new_state.state AS state,
  new_state.last_changed AS last_changed
FROM bus_events WHERE new_state IS NOT NULL
