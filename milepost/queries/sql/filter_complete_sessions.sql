-- uses: passes
SELECT vid, xway, dir, start_time, end_time FROM passes WHERE n_segs = 5
