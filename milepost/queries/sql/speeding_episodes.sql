-- uses: speed_fines
WITH gaps AS (
  SELECT *, time::BIGINT - lag(time) OVER (PARTITION BY vid, xway, dir ORDER BY time) AS gap
  FROM speed_fines
), numbered AS (
  SELECT *, count(*) FILTER (gap > 31) OVER (PARTITION BY vid, xway, dir ORDER BY time) AS episode
  FROM gaps
)
SELECT vid, xway, dir, min(time) AS start_time, max(time) AS end_time, count(*) AS n_fines,
       max(spd) AS max_spd, avg(spd) AS mean_spd, min(seg) AS min_seg, max(seg) AS max_seg
FROM numbered
GROUP BY vid, xway, dir, episode
