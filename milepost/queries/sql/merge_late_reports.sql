-- uses: reports
SELECT time, vid, spd, xway, lane, dir, seg, pos,
       if(bool_or(upload_id IS NULL), NULL, min(upload_id)) AS upload_id
FROM (
  SELECT * FROM reports
  UNION ALL BY NAME SELECT * FROM late_reports WHERE COLUMNS(*) IS NOT NULL
)
GROUP BY time, vid, spd, xway, lane, dir, seg, pos
