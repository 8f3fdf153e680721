WITH {readings}, {rollup},
span AS (SELECT site_id, entity_id, min(window_start) AS lo, max(window_start) AS hi FROM rollup GROUP BY ALL),
grid AS (SELECT site_id, entity_id, unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS window_start FROM span)
SELECT g.site_id, g.entity_id, g.window_start, CAST(timezone('UTC', g.window_start) AS DATE) AS date
FROM grid g ANTI JOIN rollup r USING (site_id, entity_id, window_start)
