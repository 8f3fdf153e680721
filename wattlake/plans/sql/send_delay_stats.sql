WITH once AS (SELECT DISTINCT ON (event_id) * FROM bus_events),
d AS (SELECT site_id, CAST(timezone('UTC', time_fired) AS DATE) AS date,
        (epoch_us(sent_at) - epoch_us(time_fired)) / 1000000.0 AS delay FROM once)
SELECT site_id, date, count(*) AS events, min(delay) AS min_delay, avg(delay) AS mean_delay,
  max(delay) AS max_delay, count(*) FILTER (WHERE delay >= 36) AS stale, count(*) FILTER (WHERE delay < 0) AS skewed
FROM d GROUP BY ALL
