-- uses: reports
SELECT vid, xway, dir, count(*) AS n_reports FROM reports GROUP BY ALL
