-- uses: reports
SELECT xway, dir, seg, (floor(time / 60)::BIGINT - age) * 60 AS window_start,
       count(*) AS n_reports, avg(spd) AS mean_spd, max(spd) AS max_spd,
       count(*) FILTER (spd > 90) AS n_speeding
FROM (SELECT *, unnest(range(5)) AS age FROM reports)
GROUP BY ALL
