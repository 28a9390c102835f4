-- uses: position_runs
SELECT vid, xway, dir, pos, start_time, end_time, n_reports,
       lead(start_time) OVER (PARTITION BY vid, xway, dir ORDER BY start_time, pos) AS cleared_time,
       if(cleared_time IS NULL, 'open', 'cleared') AS status
FROM position_runs
QUALIFY n_reports >= 4
