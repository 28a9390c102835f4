-- The maximal runs of a track's consecutive reports from one position, of any length.
-- uses: reports
SELECT vid, xway, dir, pos, first(seg ORDER BY time, seg) AS seg,
       min(time) AS start_time, max(time) AS end_time, count(*) AS n_reports, max(spd) AS max_spd
FROM (
  SELECT *, dense_rank() OVER (PARTITION BY vid, xway, dir ORDER BY time, pos)
            - dense_rank() OVER (PARTITION BY vid, xway, dir, pos ORDER BY time) AS run
  FROM reports
)
GROUP BY vid, xway, dir, pos, run
