-- uses: warned_reports
SELECT vid, xway, dir, accident_pos, min(time) AS warn_time FROM warned_reports GROUP BY ALL
