-- uses: offences, offences over distinct_reports
SELECT xway, report, count(*) FILTER (raw) AS n_raw, count(*) FILTER (NOT raw) AS n_distinct
FROM (
  SELECT *, true AS raw FROM offences
  UNION ALL SELECT *, false FROM offences_over_distinct_reports
)
GROUP BY ALL
