unwrapped AS (
  SELECT event_id, site_id, time_fired, sent_at, new_state.entity_id AS entity_id, new_state.state AS state,
    new_state.last_changed AS last_changed
  FROM bus_events WHERE new_state IS NOT NULL
),
allowed AS (
  SELECT u.* FROM unwrapped u
  WHERE u.site_id NOT IN (SELECT site_id FROM stream_filters)
     OR EXISTS (SELECT 1 FROM stream_filters f WHERE f.site_id = u.site_id AND f.entity_id = u.entity_id)
),
changes AS (
  SELECT * FROM allowed WHERE state IS NOT NULL AND state NOT IN ('', 'unknown', 'unavailable')
)
