-- Each report with its predecessor by time, position and arrival.
-- uses: reports
SELECT *, lag(time) OVER track AS prev_time, lag(pos) OVER track AS prev_pos,
       lag(spd) OVER track AS prev_spd, lag(lane) OVER track AS prev_lane,
       time::BIGINT - prev_time AS elapsed
FROM reports
WINDOW track AS (PARTITION BY vid, xway, dir ORDER BY time, pos, arrival_no)
