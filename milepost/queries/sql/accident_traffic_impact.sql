-- uses: stop_episodes, reports
SELECT s.vid, s.xway, s.dir, s.pos, s.seg, start_time, end_time,
       count(*) FILTER (time < start_time) AS n_before,
       count(*) FILTER (time BETWEEN start_time AND end_time) AS n_during,
       count(*) FILTER (time > end_time) AS n_after,
       avg(spd) FILTER (time < start_time) AS before_spd,
       avg(spd) FILTER (time BETWEEN start_time AND end_time) AS during_spd,
       avg(spd) FILTER (time > end_time) AS after_spd
FROM stop_episodes s
LEFT JOIN reports r
  ON r.xway = s.xway AND r.dir = s.dir AND r.seg = s.seg AND r.vid <> s.vid
 AND time BETWEEN start_time::BIGINT - 600 AND end_time::BIGINT + 600
GROUP BY ALL
