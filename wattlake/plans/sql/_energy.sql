seq AS (
  SELECT t.site_id, t.entity_id, t.source, t.ts, t.watts, coalesce(s.tz, 'UTC') AS tz,
    lead(t.ts) OVER (PARTITION BY t.site_id, t.entity_id ORDER BY t.ts, t.state ASC NULLS FIRST) AS next_ts
  FROM typed t LEFT JOIN sites s USING (site_id) WHERE t.ts IS NOT NULL
),
holds AS (SELECT * FROM seq WHERE watts IS NOT NULL AND next_ts IS NOT NULL AND next_ts > ts),
days AS (
  SELECT h.*, CAST(unnest(generate_series(CAST(timezone(tz, ts) AS DATE),
                                          CAST(timezone(tz, next_ts - INTERVAL 1 MICROSECOND) AS DATE),
                                          INTERVAL 1 DAY)) AS DATE) AS date
  FROM holds h
),
pieces AS (
  SELECT site_id, entity_id, source, greatest(ts, timezone(tz, CAST(date AS TIMESTAMP))) AS start_ts,
    least(next_ts, timezone(tz, CAST(date + 1 AS TIMESTAMP))) AS end_ts, date, watts
  FROM days
),
energy AS (
  SELECT site_id, entity_id, source, start_ts, end_ts, date, watts,
    (epoch_us(end_ts) - epoch_us(start_ts)) / 1000000.0 AS seconds,
    watts * ((epoch_us(end_ts) - epoch_us(start_ts)) / 1000000.0) / 3600000.0 AS kwh
  FROM pieces WHERE end_ts > start_ts
)
