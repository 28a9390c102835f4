-- uses: reports
SELECT vid, xway, dir, count(*) AS n_reports, min(time) AS first_time, max(time) AS last_time,
       min(seg) AS min_seg, max(seg) AS max_seg, count(DISTINCT seg) AS n_segs,
       avg(spd) AS mean_spd, max(spd) AS max_spd
FROM reports
GROUP BY ALL
