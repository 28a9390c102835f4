-- uses: reports, offences
SELECT vid, n_reports, max_spd,
       count(*) FILTER (report = 'speedfines') AS n_speed_fines,
       count(*) FILTER (report = 'avgspeedfines') AS n_avg_speed_fines,
       count(*) FILTER (report = 'accidents') AS n_alerts
FROM (SELECT vid, count(*) AS n_reports, max(spd) AS max_spd FROM reports GROUP BY vid)
LEFT JOIN offences USING (vid)
GROUP BY ALL
