SELECT min(arrival_no) AS arrival_no, time, vid, spd, xway, lane, dir, seg, pos,
       count(*) AS n_copies
FROM position_reports
GROUP BY ALL
