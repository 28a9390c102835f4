-- uses: all_reports
SELECT * FROM all_reports
