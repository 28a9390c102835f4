-- uses: reports
WITH signs AS (
  SELECT * FROM limit_changes
  QUALIFY row_number() OVER (PARTITION BY xway, dir, seg, time ORDER BY change_id DESC) = 1
)
SELECT r.arrival_no, r.time, r.vid, r.xway, r.seg, r.dir, r.spd,
       coalesce(s.limit_mph, 90) AS limit_mph, s.change_id
FROM reports r
ASOF LEFT JOIN signs s ON r.xway = s.xway AND r.dir = s.dir AND r.seg = s.seg AND r.time >= s.time
WHERE r.spd > coalesce(s.limit_mph, 90)
