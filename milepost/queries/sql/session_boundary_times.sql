-- uses: passes
SELECT vid, xway, dir, start_time, t52 AS west_time, t56 AS east_time FROM passes
