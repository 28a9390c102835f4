-- uses: avg_speed_fines, speed_fines
SELECT vid, xway, dir, time1, time2, avg_spd, count(*) AS n_speed_fines, max(spd) AS max_spd
FROM avg_speed_fines JOIN speed_fines USING (vid, xway, dir)
WHERE time BETWEEN time1 AND time2
GROUP BY ALL
