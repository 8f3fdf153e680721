WITH {readings}, {energy},
d AS (SELECT site_id, date, sum(kwh) FILTER (WHERE source = 'meter') AS meter_kwh,
        coalesce(sum(kwh) FILTER (WHERE source = 'circuits'), 0.0) AS circuit_kwh FROM energy GROUP BY ALL)
SELECT site_id, date, meter_kwh, circuit_kwh, meter_kwh - circuit_kwh AS unmonitored_kwh,
  CASE WHEN meter_kwh = 0 THEN NULL ELSE 100.0 * circuit_kwh / meter_kwh END AS monitored_pct
FROM d WHERE meter_kwh IS NOT NULL
