-- uses: reports
SELECT arrival_no, vid, xway, dir, time, (count(*) OVER frame)::INT AS n_frame,
       first_value(time) OVER frame AS first_time, first_value(seg) OVER frame AS first_seg,
       (max(pos) OVER frame)::BIGINT - min(pos) OVER frame AS pos_spread,
       n_frame = 4 AND pos_spread = 0 AS stationary
FROM reports
WINDOW frame AS (PARTITION BY vid, xway, dir ORDER BY time, pos, seg, arrival_no ROWS 3 PRECEDING)
