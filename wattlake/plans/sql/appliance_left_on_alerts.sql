WITH {readings}, {changes},
seq AS (
  SELECT site_id, entity_id, ts, watts, lead(ts) OVER w AS next_ts, row_number() OVER w AS rn,
    sum(CASE WHEN coalesce(watts > 0, false) THEN 0 ELSE 1 END) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM typed WHERE source = 'circuits' AND ts IS NOT NULL
  WINDOW w AS (PARTITION BY site_id, entity_id ORDER BY ts, state ASC NULLS FIRST)
),
lengths AS (
  SELECT site_id, entity_id, (epoch_us(arg_max(coalesce(next_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00'), rn)) - epoch_us(min(ts))) / 1e6 AS seconds
  FROM seq WHERE coalesce(watts > 0, false) GROUP BY site_id, entity_id, run HAVING bool_and(next_ts IS NOT NULL)
),
ranked AS (SELECT *, count(*) OVER (PARTITION BY site_id, entity_id ORDER BY seconds) AS up_to, count(*) OVER (PARTITION BY site_id, entity_id) AS n FROM lengths),
limits AS (SELECT site_id, entity_id, min(seconds) AS limit_seconds FROM ranked WHERE 100 * up_to >= 95 * n GROUP BY ALL),
once AS (
  SELECT DISTINCT ON (event_id) c.*, l.limit_seconds, coalesce(CASE WHEN regexp_full_match(state, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
    THEN try_cast(state AS DOUBLE) END > 0, false) AS is_on
  FROM changes c JOIN limits l USING (site_id, entity_id)
),
turns AS (SELECT *, lag(is_on, 1, false) OVER (PARTITION BY site_id, entity_id ORDER BY time_fired, event_id) AS was_on FROM once),
runs AS (
  SELECT *, lead(time_fired) OVER (PARTITION BY site_id, entity_id ORDER BY time_fired, event_id) AS off_at FROM turns WHERE is_on <> was_on
)
SELECT site_id, entity_id, time_fired AS run_start, limit_seconds, time_fired + to_microseconds(CAST(round(limit_seconds * 1e6) AS BIGINT)) AS alert_at
FROM runs
WHERE is_on AND (epoch_us(coalesce(off_at, (SELECT max(time_fired) FROM bus_events))) - epoch_us(time_fired)) / 1e6 > limit_seconds
