WITH listed AS (SELECT site_id, entity_id FROM circuits UNION SELECT site_id, meter_entity_id FROM sites WHERE meter_entity_id IS NOT NULL),
events AS (SELECT DISTINCT ON (event_id) event_id, site_id, new_state.entity_id AS entity_id, time_fired, new_state.state AS state
           FROM bus_events WHERE new_state IS NOT NULL),
seq AS (
  SELECT e.site_id, e.entity_id, coalesce(s.tz, 'UTC') AS tz, time_fired AS ts,
    lead(time_fired) OVER (PARTITION BY e.site_id, e.entity_id ORDER BY time_fired, event_id) AS next_ts,
    CASE WHEN regexp_full_match(state, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN try_cast(state AS DOUBLE) END AS watts
  FROM events e JOIN listed l ON l.site_id = e.site_id AND l.entity_id = e.entity_id LEFT JOIN sites s ON s.site_id = e.site_id
),
days AS (
  SELECT *, CAST(unnest(generate_series(CAST(timezone(tz, ts) AS DATE), CAST(timezone(tz, next_ts - INTERVAL 1 MICROSECOND) AS DATE), INTERVAL 1 DAY)) AS DATE) AS date
  FROM seq WHERE watts IS NOT NULL AND next_ts > ts
),
parts AS (
  SELECT site_id, entity_id, date, watts, (epoch_us(least(next_ts, timezone(tz, CAST(date + 1 AS TIMESTAMP))))
    - epoch_us(greatest(ts, timezone(tz, CAST(date AS TIMESTAMP))))) / 1e6 AS seconds
  FROM days
)
SELECT site_id, entity_id, date, sum(watts * seconds / 3.6e6) AS kwh, sum(seconds) AS covered_seconds FROM parts GROUP BY ALL
