WITH {readings}, {rollup}
SELECT site_id, entity_id, local_date AS date, arg_min(window_start, (-average_state, window_start)) AS peak_time,
  max(average_state) AS peak_watts
FROM local_rollup GROUP BY ALL
