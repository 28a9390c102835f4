-- The reports that have all eight fields.
SELECT * FROM position_reports WHERE COLUMNS(*) IS NOT NULL
