WITH {changes}
SELECT site_id, CAST(timezone('UTC', sent_at) AS DATE) AS date, count(*) AS checked,
  count(*) FILTER (WHERE epoch_us(sent_at) - epoch_us(time_fired) >= 36000000) AS stale
FROM changes GROUP BY ALL
