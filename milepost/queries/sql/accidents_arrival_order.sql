-- uses: reports
SELECT frame[1].time AS time1,
       coalesce([r.time FOR r IN frame IF r <> frame[1]][-1], frame[1].time) AS time2,
       vid, xway, frame[1].seg AS seg, dir, pos
FROM (
  SELECT *, list(struct_pack(time, spd, lane, seg, pos))
              OVER (PARTITION BY vid, xway, dir ORDER BY arrival_no ROWS 3 PRECEDING) AS frame
  FROM reports
)
WHERE len([r FOR r IN frame IF r.pos = pos]) = 4
