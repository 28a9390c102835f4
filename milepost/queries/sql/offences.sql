-- Every fine and alert at the time of its latest report.
-- uses: speed_fines, passes, accidents
SELECT 'speedfines' AS report, vid, xway, dir, time FROM speed_fines
UNION ALL SELECT 'avgspeedfines', vid, xway, dir, end_time FROM passes WHERE fined
UNION ALL SELECT 'accidents', vid, xway, dir, time2 FROM accidents
