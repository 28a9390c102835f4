-- uses: reports
SELECT arrival_no, vid, xway, dir, time,
       max(time) OVER (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS newest_time,
       newest_time::BIGINT - time >= 31 AS expired
FROM reports
WHERE seg BETWEEN 52 AND 56
QUALIFY time < newest_time
