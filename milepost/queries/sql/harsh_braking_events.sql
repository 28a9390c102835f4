-- uses: report_steps
SELECT arrival_no, vid, xway, dir, time, seg, pos, prev_spd, spd
FROM report_steps
WHERE elapsed BETWEEN 1 AND 31 AND prev_spd::BIGINT - spd >= 40
