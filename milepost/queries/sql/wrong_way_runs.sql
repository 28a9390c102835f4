-- uses: reports
WITH steps AS (
  SELECT *, coalesce(time::BIGINT - lag(time) OVER track BETWEEN 1 AND 31
                     AND if(dir = 0, pos < lag(pos) OVER track, pos > lag(pos) OVER track), false)
              AS backward
  FROM (SELECT DISTINCT vid, xway, dir, time, pos FROM reports WHERE dir IN (0, 1))
  WINDOW track AS (PARTITION BY vid, xway, dir ORDER BY time, pos)
), numbered AS (
  SELECT *, count(*) FILTER (NOT backward) OVER (PARTITION BY vid, xway, dir ORDER BY time, pos)
              AS run
  FROM steps
)
SELECT vid, xway, dir, min(time) AS start_time, max(time) AS end_time,
       arg_min(pos, time) AS start_pos, arg_max(pos, time) AS end_pos, count(*) - 1 AS n_steps
FROM numbered
GROUP BY vid, xway, dir, run
HAVING n_steps >= 3
