-- One segment's travel lanes for five minutes.
-- uses: reports
SELECT xway, dir, seg, floor(time / 300)::BIGINT * 300 AS window_start,
       count(*) AS n_reports, sum(spd)::BIGINT AS spd_sum, list(DISTINCT vid) AS vids,
       count(*) >= 3 AND avg(spd) < 40 AS congested
FROM reports
WHERE lane BETWEEN 1 AND 3
GROUP BY xway, dir, seg, window_start
