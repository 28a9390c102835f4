-- uses: speed_fines over parsed_lines, avg_speed_fines over parsed_lines
-- uses: accidents over parsed_lines
SELECT report, time1, time2, vid, xway, seg, dir, spd, avg_spd, pos
FROM (
  SELECT 'speedfines' AS report, * RENAME (time AS time1) FROM speed_fines_over_parsed_lines
  UNION ALL BY NAME SELECT 'avgspeedfines' AS report, * FROM avg_speed_fines_over_parsed_lines
  UNION ALL BY NAME SELECT 'accidents' AS report, * FROM accidents_over_parsed_lines
)
