WITH {readings}, {energy}, {rollup},
d AS (SELECT site_id, date, sum(kwh) FILTER (WHERE source = 'meter') AS meter_kwh,
        sum(kwh) FILTER (WHERE source = 'circuits') AS circuit_kwh FROM energy GROUP BY ALL),
p AS (SELECT site_id, local_date AS date, max(average_state) AS peak_watts,
        arg_min(window_start, (-average_state, window_start)) AS peak_time FROM local_rollup GROUP BY ALL)
SELECT coalesce(d.site_id, p.site_id) AS site_id, coalesce(d.date, p.date) AS date,
  coalesce(d.meter_kwh, d.circuit_kwh) AS kwh, d.meter_kwh, d.circuit_kwh, p.peak_watts, p.peak_time
FROM d FULL JOIN p ON d.site_id = p.site_id AND d.date = p.date
