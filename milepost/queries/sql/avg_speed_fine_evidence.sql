-- uses: zone_reports, passes
SELECT vid, xway, dir, time1, time2,
       row_number() OVER (PARTITION BY vid, xway, dir, pass_no ORDER BY time, arrival_no)
         AS report_no,
       arrival_no, time, seg, pos, spd
FROM zone_reports JOIN passes USING (vid, xway, dir, pass_no)
WHERE fined
