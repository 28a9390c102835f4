-- uses: avg_speed_fines, avg_speed_fines over restated_reports
SELECT vid, xway, dir, time1, time2, a.avg_spd AS old_avg_spd, b.avg_spd AS new_avg_spd
FROM avg_speed_fines a
FULL JOIN avg_speed_fines_over_restated_reports b USING (vid, xway, dir, time1, time2)
