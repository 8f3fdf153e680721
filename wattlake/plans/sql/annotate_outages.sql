WITH {readings}, {gaps},
m AS (SELECT g.site_id, g.gap_start, g.gap_end, n.start_ts, n.end_ts, n.reason,
        row_number() OVER (PARTITION BY g.site_id, g.gap_start ORDER BY n.start_ts, n.reason ASC NULLS LAST) AS rn
      FROM gaps g JOIN notes n ON g.site_id = n.site_id AND n.start_ts < g.gap_end
        AND (n.end_ts IS NULL OR n.end_ts > g.gap_start))
SELECT g.site_id, g.gap_start, g.gap_end, m.start_ts AS outage_start, m.end_ts AS outage_end, m.reason
FROM gaps g LEFT JOIN m ON g.site_id = m.site_id AND g.gap_start = m.gap_start AND m.rn = 1
