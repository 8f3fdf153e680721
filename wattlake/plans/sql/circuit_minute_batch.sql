WITH {readings}
SELECT site_id, entity_id, to_timestamp(floor(epoch(ts) / 60) * 60) AS window_start, avg(watts) AS average_state,
  CAST(timezone('UTC', to_timestamp(floor(epoch(ts) / 60) * 60)) AS DATE) AS date
FROM typed WHERE source = 'circuits' AND ts IS NOT NULL
  AND try_strptime(substr(file_name, 1, 10), '%Y-%m-%d')::DATE BETWEEN DATE '2024-10-01' AND DATE '2024-11-30'
GROUP BY ALL
