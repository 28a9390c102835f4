-- The reports from the controlled stretch, numbered by pass and by crossing within their track.
-- uses: reports
SELECT *, count(*) FILTER (gap > 31) OVER track AS pass_no,
       count(*) FILTER (gap > 120) OVER track AS crossing_no
FROM (
  SELECT *, time::BIGINT - lag(time) OVER (PARTITION BY vid, xway, dir ORDER BY time) AS gap
  FROM reports
  WHERE seg BETWEEN 52 AND 56
)
WINDOW track AS (PARTITION BY vid, xway, dir ORDER BY time)
