-- uses: zone_reports
SELECT vid, xway, dir, pass_no, crossing_no,
       min(time) AS start_time, max(time) AS end_time, count(*) AS n_reports,
       count(DISTINCT seg)::INT AS n_segs, avg(spd) AS avg_spd,
       max(pos)::BIGINT - min(pos) AS distance,
       if(dir = 1, max(time) FILTER (seg = 52), min(time) FILTER (seg = 52)) AS t52,
       if(dir = 0, max(time) FILTER (seg = 56), min(time) FILTER (seg = 56)) AS t56,
       least(t52, t56) AS time1, greatest(t52, t56) AS time2,
       n_segs = 5 AND avg_spd >= 60 AS fined
FROM zone_reports
GROUP BY vid, xway, dir, pass_no, crossing_no
