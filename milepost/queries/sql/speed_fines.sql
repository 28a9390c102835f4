-- uses: reports
SELECT time, vid, xway, seg, dir, spd FROM reports WHERE spd > 90
