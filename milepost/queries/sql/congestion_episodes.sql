-- uses: cells
SELECT xway, dir, seg, min(window_start) AS start_time, max(window_start) + 300 AS end_time,
       sum(c.n_reports)::BIGINT AS n_reports, len(list_distinct(flatten(list(vids)))) AS n_vehicles,
       sum(spd_sum) / sum(c.n_reports) AS mean_spd
FROM (
  SELECT *, window_start - 300 * rank() OVER (PARTITION BY xway, dir, seg ORDER BY window_start)
              AS episode
  FROM cells
  WHERE congested
) c
GROUP BY xway, dir, seg, episode
