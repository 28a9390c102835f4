-- uses: frames
SELECT vid, xway, dir, first_time AS time1, time AS time2, first_seg FROM frames WHERE n_frame = 4
