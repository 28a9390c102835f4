-- uses: reports
SELECT vid, xway, dir, time AS last_time, pos
FROM (
  SELECT vid, xway, dir, time, max(pos) AS pos, bool_or(lane = 4) AS exited,
         lead(time) OVER (PARTITION BY vid, xway, dir ORDER BY time) AS next_time
  FROM reports
  GROUP BY vid, xway, dir, time
)
WHERE NOT exited AND coalesce(next_time, (SELECT max(time) FROM reports)) > time::BIGINT + 120
