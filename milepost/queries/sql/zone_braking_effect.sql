-- uses: passes, reports
SELECT vid, xway, dir, start_time, end_time,
       avg(spd) FILTER (start_time::BIGINT - time BETWEEN 1 AND 300) AS before_spd,
       avg_spd AS zone_spd,
       avg(spd) FILTER (time::BIGINT - end_time BETWEEN 1 AND 300) AS after_spd
FROM passes
LEFT JOIN (SELECT * FROM reports WHERE seg NOT BETWEEN 52 AND 56) USING (vid, xway, dir)
WHERE n_segs = 5
GROUP BY ALL
