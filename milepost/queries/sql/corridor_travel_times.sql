-- uses: cells
WITH RECURSIVE crossings AS (
  SELECT *, ceil(3600 * n_reports / greatest(spd_sum, 5 * n_reports))::BIGINT AS takes FROM cells
), journeys AS (
  SELECT DISTINCT xway, dir, window_start AS depart_time, 0 AS step,
         0::BIGINT AS travel_seconds, 0 AS n_measured
  FROM cells
  WHERE dir IN (0, 1)
  UNION ALL
  SELECT j.xway, j.dir, depart_time, step + 1,
         travel_seconds + coalesce(takes, 60), n_measured + (takes IS NOT NULL)::INT
  FROM journeys j
  LEFT JOIN crossings c
    ON c.xway = j.xway AND c.dir = j.dir AND c.seg = if(j.dir = 0, step, 99 - step)
   AND c.window_start = depart_time + travel_seconds // 300 * 300
  WHERE step < 100
)
SELECT xway, dir, depart_time, travel_seconds, n_measured FROM journeys WHERE step = 100
