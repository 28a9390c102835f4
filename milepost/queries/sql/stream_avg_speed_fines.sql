-- uses: avg_speed_fines
SELECT * FROM avg_speed_fines
