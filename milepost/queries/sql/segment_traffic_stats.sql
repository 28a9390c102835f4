-- uses: reports
SELECT xway, dir, seg, minute_no, count(*) AS n_reports, count(DISTINCT vid) AS n_vehicles,
       count(*) FILTER (spd > 90) AS n_speeding, avg(spd) AS mean_spd,
       sum(sum(spd)) OVER recent / sum(count(*)) OVER recent AS trailing_spd
FROM (SELECT *, floor(time / 60)::INT AS minute_no FROM reports)
GROUP BY xway, dir, seg, minute_no
WINDOW recent AS (PARTITION BY xway, dir, seg ORDER BY minute_no RANGE 4 PRECEDING)
