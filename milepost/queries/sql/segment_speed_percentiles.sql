-- uses: reports
SELECT xway, dir, seg, len(speeds) AS n_reports,
       speeds[(50 * len(speeds) + 99) // 100] AS p50,
       speeds[(85 * len(speeds) + 99) // 100] AS p85,
       speeds[(95 * len(speeds) + 99) // 100] AS p95,
       n_speeding / len(speeds) AS speeding_share
FROM (
  SELECT xway, dir, seg, list(spd ORDER BY spd) AS speeds, count(*) FILTER (spd > 90) AS n_speeding
  FROM reports
  WHERE lane BETWEEN 1 AND 3
  GROUP BY ALL
)
