-- uses: frames
SELECT vid, xway, dir, first_time AS time1, time AS time2, pos FROM frames WHERE stationary
