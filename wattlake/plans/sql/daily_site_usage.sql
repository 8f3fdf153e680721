WITH {readings}, {energy},
d AS (SELECT site_id, date, sum(kwh) FILTER (WHERE source = 'meter') AS meter_kwh,
        sum(kwh) FILTER (WHERE source = 'circuits') AS circuit_kwh FROM energy GROUP BY ALL)
SELECT site_id, date, meter_kwh, circuit_kwh, coalesce(meter_kwh, circuit_kwh) AS kwh FROM d
