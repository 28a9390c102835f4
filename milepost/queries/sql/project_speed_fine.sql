-- uses: speed_fines
SELECT * FROM speed_fines
