-- uses: position_runs
SELECT vid, xway, dir, pos, seg, start_time, end_time, n_reports, n_reports - 3 AS n_alerts, max_spd
FROM position_runs
WHERE n_reports >= 4
