-- uses: stop_episodes, offences
SELECT s.vid, s.xway, s.dir, pos, start_time,
       count(*) FILTER (report = 'speedfines') AS n_speed_fines,
       max(time) FILTER (report = 'speedfines') AS last_fine_time,
       count(*) FILTER (report = 'avgspeedfines') AS n_avg_speed_fines
FROM stop_episodes s
LEFT JOIN offences o
  ON o.vid = s.vid AND o.xway = s.xway AND o.dir = s.dir
 AND time >= start_time::BIGINT - 600 AND time < start_time
GROUP BY ALL
