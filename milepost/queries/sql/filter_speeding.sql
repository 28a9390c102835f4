-- uses: reports
SELECT * FROM reports WHERE spd > 90
