-- uses: reports, zone_passes
WITH placed AS (
  SELECT *,
         row_number() OVER (PARTITION BY vid, xway, dir ORDER BY time, pos, seg, arrival_no)
         - row_number() OVER (PARTITION BY vid, xway, dir, pos ORDER BY time, seg, arrival_no) AS run
  FROM reports
), evidence AS (
  SELECT arrival_no FROM placed
  QUALIFY spd > 90 OR count(*) OVER (PARTITION BY vid, xway, dir, pos, run) >= 4
  UNION
  SELECT arrival_no FROM reports JOIN zone_passes USING (vid, xway, dir)
  WHERE verdict = 'fined' AND seg BETWEEN 52 AND 56 AND time BETWEEN start_time AND end_time
)
FROM position_reports WHERE time IS NULL OR time >= 2151000 OR arrival_no IN (FROM evidence)
