WITH f AS (SELECT DISTINCT file_name FROM readings_raw),
k AS (
  SELECT file_name,
    CASE WHEN regexp_full_match(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}_sensor\..+\.csv') THEN 'meter'
         WHEN regexp_full_match(file_name, '[0-9]{4}-[0-9]{2}-[0-9]{2}_.+\.csv')
              AND NOT starts_with(regexp_extract(file_name, '^[0-9]{4}-[0-9]{2}-[0-9]{2}_(.+)\.csv$', 1), 'sensor.') THEN 'circuit'
         WHEN regexp_full_match(file_name, '.+-[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv') THEN 'single_day' END AS layout
  FROM f
),
p AS (
  SELECT file_name, layout,
    CASE layout WHEN 'meter' THEN substr(file_name, 1, 10) WHEN 'circuit' THEN substr(file_name, 1, 10)
                WHEN 'single_day' THEN regexp_extract(file_name, '-([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv$', 1) END AS day_text,
    CASE layout WHEN 'meter' THEN regexp_extract(file_name, '^[0-9]{4}-[0-9]{2}-[0-9]{2}_sensor\.(.+)\.csv$', 1)
                WHEN 'circuit' THEN regexp_extract(file_name, '^[0-9]{4}-[0-9]{2}-[0-9]{2}_(.+)\.csv$', 1)
                WHEN 'single_day' THEN regexp_extract(file_name, '^(.+)-[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv$', 1) END AS name
  FROM k
)
SELECT file_name, CAST(try_strptime(day_text, '%Y-%m-%d') AS DATE) AS date,
  CASE WHEN try_strptime(day_text, '%Y-%m-%d') IS NOT NULL THEN 'sensor.' || name END AS entity_id,
  CASE WHEN try_strptime(day_text, '%Y-%m-%d') IS NOT NULL THEN layout END AS layout
FROM p
