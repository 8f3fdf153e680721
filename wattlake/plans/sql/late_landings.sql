WITH f AS (SELECT site_id, file_name, min(landed_at) AS first_landed,
             try_strptime(substr(file_name, 1, 10), '%Y-%m-%d')::DATE AS file_day FROM readings_raw GROUP BY site_id, file_name)
SELECT site_id, file_name, file_day, first_landed,
  (epoch_us(first_landed) - epoch_us(timezone('UTC', CAST(file_day + 1 AS TIMESTAMP)))) / 3600000000.0 AS hours_late
FROM f WHERE file_day IS NOT NULL AND first_landed > timezone('UTC', CAST(file_day + 1 AS TIMESTAMP)) + INTERVAL 7 DAY
