-- uses: speed_fines
WITH RECURSIVE due AS (
  SELECT vid, time,
         count(*) OVER (PARTITION BY vid ORDER BY time::BIGINT RANGE 599 PRECEDING)::INT AS n_recent
  FROM (SELECT DISTINCT vid, time FROM speed_fines)
  QUALIFY n_recent >= 10
), calls AS (
  SELECT vid, 1 AS call_no, min(time) AS time FROM due GROUP BY vid
  UNION ALL
  SELECT c.vid, call_no + 1, min(d.time)
  FROM calls c JOIN due d ON d.vid = c.vid AND d.time >= c.time::BIGINT + 1800
  GROUP BY c.vid, call_no
)
SELECT vid, call_no, time, n_recent FROM calls JOIN due USING (vid, time)
