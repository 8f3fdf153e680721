WITH {readings}, {rollup}
SELECT site_id, entity_id, window_start, average_state, date FROM rollup ORDER BY site_id, entity_id, window_start
