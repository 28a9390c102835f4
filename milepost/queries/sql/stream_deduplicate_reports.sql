-- uses: distinct_reports
SELECT * FROM distinct_reports
