-- uses: reports
SELECT xway, wait_seconds, count(*) AS n_reports,
       count(*) FILTER (newest::BIGINT - time > wait_seconds) AS n_late,
       n_late / n_reports AS late_share
FROM (
  SELECT xway, time, unnest([0, 1, 30, 60, 300, 900]) AS wait_seconds,
         max(time) OVER (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS newest
  FROM reports
)
GROUP BY xway, wait_seconds
