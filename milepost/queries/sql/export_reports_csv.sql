-- uses: reports
SELECT xway, concat_ws(',', time, vid, spd, xway, lane, dir, seg, pos) AS line FROM reports
