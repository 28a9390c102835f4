-- uses: passes
SELECT time1, time2, vid, xway, dir, avg_spd FROM passes WHERE fined
