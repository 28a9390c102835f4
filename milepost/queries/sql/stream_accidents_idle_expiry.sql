-- uses: reports
SELECT times[1] AS time1, time AS time2, vid, xway, first_seg AS seg, dir, pos
FROM (
  SELECT *, list(time) OVER frame AS times, list(pos) OVER frame AS positions,
         first_value(seg) OVER frame AS first_seg
  FROM reports
  WINDOW frame AS (PARTITION BY vid, xway, dir ORDER BY time, pos, seg ROWS 3 PRECEDING)
)
WHERE positions = [pos, pos, pos, pos]
  AND list_max([times[i + 1]::BIGINT - times[i] FOR i IN [1, 2, 3]]) <= 120
