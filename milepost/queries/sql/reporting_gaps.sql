-- uses: reports
SELECT vid, xway, dir, time AS gap_start,
       lead(time) OVER (PARTITION BY vid, xway, dir ORDER BY time) AS gap_end,
       (gap_end::BIGINT - time + 15) // 30 - 1 AS n_missed
FROM (SELECT vid, xway, dir, time, bool_or(lane = 4) AS exited FROM reports GROUP BY ALL)
QUALIFY gap_end::BIGINT - time > 31 AND NOT exited
