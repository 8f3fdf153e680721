WITH readings_then AS (SELECT * FROM readings_raw WHERE landed_at < TIMESTAMPTZ '2024-12-02 00:00:00+00'),
messages_then AS (SELECT message_id FROM wire_messages WHERE enqueued_at < TIMESTAMPTZ '2024-12-02 00:00:00+00'),
{decoded},
cur AS (SELECT r.* FROM readings_then r JOIN (SELECT site_id, file_name, max(landed_at) AS landed_at FROM readings_then GROUP BY ALL) m
        USING (site_id, file_name, landed_at)),
exported AS (
  SELECT DISTINCT site_id, entity_id, try_cast(last_changed AS TIMESTAMPTZ) AS ts FROM cur
  WHERE regexp_full_match(last_changed, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
    AND state IS NOT NULL AND state NOT IN ('', 'unknown', 'unavailable')
),
streamed AS (SELECT DISTINCT site_id, entity_id, ts FROM decoded_ts SEMI JOIN messages_then USING (message_id)
             WHERE NOT corrupt AND ts IS NOT NULL AND state IS NOT NULL AND state NOT IN ('', 'unknown', 'unavailable')),
holes AS (SELECT DISTINCT site_id, entity_id, CAST(timezone('UTC', ts) AS DATE) AS date FROM streamed s
          WHERE NOT EXISTS (SELECT 1 FROM exported e WHERE e.site_id = s.site_id AND e.entity_id = s.entity_id AND e.ts = s.ts)),
expected AS (SELECT DISTINCT site_id, entity_id FROM circuits
             UNION SELECT site_id, meter_entity_id FROM sites WHERE meter_entity_id IS NOT NULL),
range_days AS (SELECT CAST(unnest(generate_series(DATE '2024-10-01', DATE '2024-11-30', INTERVAL 1 DAY)) AS DATE) AS date),
present AS (SELECT DISTINCT site_id, entity_id, CAST(try_strptime(substr(file_name, 1, 10), '%Y-%m-%d') AS DATE) AS date FROM cur),
missing AS (SELECT g.* FROM (SELECT * FROM expected, range_days) g ANTI JOIN present USING (site_id, entity_id, date)),
days AS (
  SELECT *, true AS missing FROM missing
  UNION ALL SELECT *, false FROM holes ANTI JOIN missing USING (site_id, entity_id, date) WHERE date BETWEEN DATE '2024-10-01' AND DATE '2024-11-30'
),
stated AS (SELECT *, CASE WHEN date >= DATE '2024-11-22' THEN 'fetch' ELSE 'gone' END AS status FROM days),
runs AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY site_id, entity_id, status ORDER BY date) AS INTEGER) AS run FROM stated)
SELECT site_id, entity_id, status, min(date) AS start_date, max(date) AS end_date, count(*) FILTER (WHERE missing) AS missing_days,
  count(*) FILTER (WHERE NOT missing) AS incomplete_days
FROM runs GROUP BY site_id, entity_id, status, run
