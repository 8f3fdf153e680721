WITH {decoded}
SELECT DISTINCT message_id, site_id, enqueued_at, entity_id, state, last_changed, ts,
  CAST(timezone('UTC', ts) AS DATE) AS date
FROM decoded_ts WHERE NOT corrupt
