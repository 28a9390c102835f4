-- uses: passes
SELECT vid, xway, dir, start_time, avg_spd FROM passes WHERE avg_spd >= 60
