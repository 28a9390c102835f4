WITH fields AS (
  SELECT arrival_no, pos,
         unnest(['time', 'vid', 'spd', 'xway', 'lane', 'dir', 'seg', 'pos']) AS field_name,
         unnest([time, vid, spd, xway, lane, dir, seg, pos]) AS field_value,
         unnest([NULL, NULL, 0, 0, 0, 0, 0, 0]) AS lowest,
         unnest([NULL, NULL, 100, NULL, 4, 1, 99, 527999]) AS highest
  FROM position_reports
)
SELECT arrival_no, field_name, field_value,
       CASE
         WHEN field_value IS NULL THEN 'missing'
         WHEN field_value < lowest OR field_value > highest THEN 'range'
         WHEN field_name = 'seg' AND pos BETWEEN 0 AND 527999 AND field_value <> pos // 5280
           THEN 'mismatch'
       END AS problem
FROM fields
WHERE problem IS NOT NULL
