-- uses: offences
SELECT (3 - grouping(xway) - grouping(dir) - grouping(hour_no))::INT AS depth, xway, dir, hour_no,
       count(*) FILTER (report = 'speedfines') AS n_speed_fines,
       count(*) FILTER (report = 'avgspeedfines') AS n_avg_speed_fines,
       count(*) FILTER (report = 'accidents') AS n_alerts
FROM (SELECT *, floor(time / 3600)::INT AS hour_no FROM offences)
GROUP BY ROLLUP (xway, dir, hour_no)
HAVING count(*) > 0
