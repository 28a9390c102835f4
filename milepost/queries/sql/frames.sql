-- Each report with the up to three before it, in event time.
-- uses: reports
SELECT *, count(*) OVER frame AS n_frame,
       first_value(time) OVER frame AS first_time, first_value(seg) OVER frame AS first_seg,
       n_frame = 4 AND min(pos) OVER frame = max(pos) OVER frame AS stationary
FROM reports
WINDOW frame AS (PARTITION BY vid, xway, dir ORDER BY time, pos, seg ROWS 3 PRECEDING)
