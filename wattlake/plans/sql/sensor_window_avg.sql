WITH {readings}
SELECT site_id, entity_id, to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start, avg(watts) AS average_state
FROM typed WHERE source = 'circuits' AND ts IS NOT NULL GROUP BY ALL
