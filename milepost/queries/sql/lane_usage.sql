-- uses: report_steps
SELECT xway, dir, seg, count(*) FILTER (lane = 0) AS n_entry,
       count(*) FILTER (lane = 1) AS n_lane1, count(*) FILTER (lane = 2) AS n_lane2,
       count(*) FILTER (lane = 3) AS n_lane3, count(*) FILTER (lane = 4) AS n_exit,
       count(*) FILTER (lane NOT BETWEEN 0 AND 4) AS n_other,
       count(*) FILTER (lane IN (1, 2, 3) AND prev_lane IN (1, 2, 3) AND lane <> prev_lane
                        AND elapsed BETWEEN 1 AND 31) AS n_changes
FROM report_steps
GROUP BY ALL
