-- uses: frames
SELECT vid, xway, dir, if(n_frame = 4, first_time, NULL) AS time1, time AS time2, stationary
FROM frames
