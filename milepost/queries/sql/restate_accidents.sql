-- uses: accidents, accidents over restated_reports
SELECT time1, time2, vid, xway, seg, dir, pos,
       count(*) FILTER (NOT restated) AS n_before, count(*) FILTER (restated) AS n_after
FROM (
  SELECT *, false AS restated FROM accidents
  UNION ALL SELECT *, true FROM accidents_over_restated_reports
)
GROUP BY ALL
