-- uses: reports
SELECT vid, count(*) AS n_minutes, min(minute_no) AS first_minute, max(minute_no) AS last_minute,
       max(n) AS peak_reports
FROM (
  SELECT vid, floor(time / 60)::INT AS minute_no, count(DISTINCT (time, xway, dir, pos)) AS n
  FROM reports
  GROUP BY ALL
)
WHERE n >= 4
GROUP BY vid
