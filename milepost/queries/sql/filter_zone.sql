-- uses: reports
SELECT * FROM reports WHERE seg BETWEEN 52 AND 56
