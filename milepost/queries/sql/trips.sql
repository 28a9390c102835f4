-- uses: reports
WITH gaps AS (
  SELECT *, time::BIGINT - lag(time) OVER (PARTITION BY vid, xway, dir ORDER BY time) AS gap
  FROM reports
), numbered AS (
  SELECT *, count(*) FILTER (gap > 120) OVER (PARTITION BY vid, xway, dir ORDER BY time) AS trip
  FROM gaps
)
SELECT vid, xway, dir, min(time) AS start_time, max(time) AS end_time,
       first(seg ORDER BY time, pos, seg) AS entry_seg,
       last(seg ORDER BY time, pos, seg) AS exit_seg,
       abs(last(pos ORDER BY time, pos)::BIGINT - first(pos ORDER BY time, pos)) / 5280 AS miles,
       count(*) AS n_reports, count(*) FILTER (spd > 90) AS n_speed_fines, avg(spd) AS mean_spd,
       bool_or(lane = 0) AS entered, bool_or(lane = 4) AS exited
FROM numbered
GROUP BY vid, xway, dir, trip
