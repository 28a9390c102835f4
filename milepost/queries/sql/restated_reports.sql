-- The live feed plus, once each, the uploaded reports that it lacks.
-- uses: reports
SELECT * EXCLUDE (arrival_no) FROM reports
UNION ALL
(SELECT * EXCLUDE (upload_id) FROM late_reports WHERE COLUMNS(*) IS NOT NULL
 EXCEPT
 SELECT * EXCLUDE (arrival_no) FROM reports)
