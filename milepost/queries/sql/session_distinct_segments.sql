-- uses: passes
SELECT vid, xway, dir, start_time, n_segs FROM passes
