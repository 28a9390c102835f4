-- uses: passes
SELECT vid, xway, dir, start_time, end_time, n_reports, n_segs, avg_spd, t52, t56,
       CASE WHEN n_segs < 5 THEN 'incomplete' WHEN fined THEN 'fined' ELSE 'legal' END AS verdict
FROM passes
