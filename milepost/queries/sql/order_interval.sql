-- uses: passes
SELECT vid, xway, dir, start_time, time1, time2 FROM passes WHERE n_segs = 5
