-- uses: reports
SELECT vid, time, spd, xway, lane, dir, seg, pos, count(*) OVER (PARTITION BY vid) AS n_reports
FROM reports
QUALIFY row_number() OVER (PARTITION BY vid ORDER BY time DESC, arrival_no DESC) = 1
