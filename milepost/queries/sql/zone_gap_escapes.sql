-- uses: zone_reports, passes
SELECT vid, xway, dir, min(time) AS start_time, max(time) AS end_time,
       count(DISTINCT pass_no) AS n_passes, count(DISTINCT seg)::INT AS n_segs, avg(spd) AS avg_spd
FROM zone_reports
ANTI JOIN (SELECT * FROM passes WHERE fined) USING (vid, xway, dir, crossing_no)
GROUP BY vid, xway, dir, crossing_no
HAVING min(seg) = 52 AND max(seg) = 56 AND avg(spd) >= 60
