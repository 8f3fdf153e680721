WITH {readings}, {gaps},
o AS (SELECT n.site_id, n.start_ts, n.end_ts, n.reason, count(g.gap_start) AS gaps,
        coalesce(sum((epoch_us(CASE WHEN n.end_ts IS NULL THEN g.gap_end ELSE least(n.end_ts, g.gap_end) END)
                      - epoch_us(greatest(n.start_ts, g.gap_start))) / 1000000.0), 0.0) AS gap_seconds
      FROM notes n LEFT JOIN gaps g ON g.site_id = n.site_id AND n.start_ts < g.gap_end
        AND (n.end_ts IS NULL OR n.end_ts > g.gap_start)
      GROUP BY n.site_id, n.start_ts, n.end_ts, n.reason)
SELECT site_id, start_ts, end_ts, reason, gaps, gap_seconds, gaps > 0 AS confirmed FROM o
