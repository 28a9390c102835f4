-- uses: reports
SELECT DISTINCT time, vid, spd, xway, lane, dir, seg, pos FROM reports
