WITH {readings}, {rollup}
SELECT site_id, local_date AS date, quantile_cont(average_state, 0.05) AS standby_watts, count(*) AS buckets
FROM local_rollup GROUP BY ALL
