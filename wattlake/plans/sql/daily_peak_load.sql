WITH {readings}, {rollup}
SELECT site_id, entity_id, local_date AS date, max(average_state) AS peak_watts FROM local_rollup GROUP BY ALL
