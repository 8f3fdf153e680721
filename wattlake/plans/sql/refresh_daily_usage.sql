WITH landings(version, landed_before) AS (VALUES ('old', TIMESTAMPTZ '2024-12-02 00:00:00+00'), ('new', TIMESTAMPTZ '9999-01-01 00:00:00+00')),
landed AS (SELECT v.version, r.* FROM readings_raw r, landings v WHERE r.landed_at < v.landed_before),
cur AS (SELECT l.* FROM landed l JOIN (SELECT version, site_id, file_name, max(landed_at) AS landed_at FROM landed GROUP BY ALL) m
        USING (version, site_id, file_name, landed_at)),
typed AS (
  SELECT version, site_id, entity_id, source, state,
    CASE WHEN regexp_full_match(last_changed, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
      THEN try_cast(last_changed AS TIMESTAMPTZ) END AS ts,
    CASE WHEN regexp_full_match(state, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(state AS DOUBLE) END AS watts
  FROM cur
),
seq AS (
  SELECT t.*, coalesce(s.tz, 'UTC') AS tz, lead(ts) OVER (PARTITION BY version, t.site_id, entity_id ORDER BY ts, state ASC NULLS FIRST) AS next_ts
  FROM typed t LEFT JOIN sites s USING (site_id) WHERE ts IS NOT NULL
),
days AS (
  SELECT *, CAST(unnest(generate_series(CAST(timezone(tz, ts) AS DATE), CAST(timezone(tz, next_ts - INTERVAL 1 MICROSECOND) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date
  FROM seq WHERE watts IS NOT NULL AND next_ts > ts
),
energy AS (
  SELECT version, site_id, date, source, watts * (epoch_us(least(next_ts, timezone(tz, CAST(date + 1 AS TIMESTAMP))))
    - epoch_us(greatest(ts, timezone(tz, CAST(date AS TIMESTAMP))))) / 3.6e12 AS kwh
  FROM days
),
daily AS (SELECT version, site_id, date, coalesce(sum(kwh) FILTER (WHERE source = 'meter'), sum(kwh) FILTER (WHERE source = 'circuits')) AS kwh
          FROM energy GROUP BY ALL),
both_runs AS (SELECT site_id, date, min(kwh) FILTER (WHERE version = 'old') AS old_kwh, min(kwh) FILTER (WHERE version = 'new') AS new_kwh
              FROM daily GROUP BY ALL)
SELECT * FROM both_runs
WHERE (old_kwh IS NULL) <> (new_kwh IS NULL) OR abs(new_kwh - old_kwh) > greatest(0.001, abs(new_kwh) * 1e-6)
