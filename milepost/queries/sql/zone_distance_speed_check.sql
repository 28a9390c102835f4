-- uses: passes
SELECT vid, xway, dir, start_time, end_time::BIGINT - start_time AS seconds, distance, avg_spd,
       distance * 3600 / (5280 * nullif(seconds, 0)) AS travel_mph,
       (avg_spd >= 60) <> (distance >= 88 * nullif(seconds, 0)) AS disagree
FROM passes
WHERE n_segs = 5
