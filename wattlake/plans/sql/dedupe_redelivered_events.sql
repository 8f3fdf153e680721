SELECT DISTINCT ON (event_id) * FROM bus_events
