-- uses: report_steps
SELECT arrival_no, vid, xway, dir, prev_time, time, prev_pos, pos
FROM report_steps
WHERE abs(pos::BIGINT - prev_pos) > 176 * elapsed
