-- uses: position_runs
WITH reviewed AS (
  SELECT n_reports, arg_max(lower(trim(finding, ' ')), review_id) AS finding
  FROM position_runs r
  LEFT JOIN stop_reviews v
    ON v.vid = r.vid AND finding IS NOT NULL AND v.time BETWEEN start_time AND end_time
  WHERE n_reports >= 2
  GROUP BY r.vid, xway, dir, pos, start_time, n_reports
)
SELECT threshold::INT AS min_reports, count(n_reports) AS n_stops,
       coalesce(sum(n_reports - threshold + 1), 0)::BIGINT AS n_alerts,
       count(*) FILTER (finding IN ('crash', 'breakdown')) AS n_confirmed,
       count(*) FILTER (finding NOT IN ('crash', 'breakdown')) AS n_dismissed
FROM generate_series(2, 12) thresholds (threshold) LEFT JOIN reviewed ON n_reports >= threshold
GROUP BY threshold
