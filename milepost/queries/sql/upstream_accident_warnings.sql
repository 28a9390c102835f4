-- uses: warned_reports
SELECT * FROM warned_reports
QUALIFY row_number()
          OVER (PARTITION BY arrival_no ORDER BY distance, alert_time DESC, accident_vid) = 1
