-- uses: reports, passes
SELECT 'radar' AS control, limit_mph::INT AS limit_mph,
       count(vid) AS n_fines, count(DISTINCT vid) AS n_vehicles
FROM generate_series(70, 100, 5) limits (limit_mph) LEFT JOIN reports ON spd > limit_mph
GROUP BY ALL
UNION ALL
SELECT 'zone', limit_mph::INT, count(vid), count(DISTINCT vid)
FROM generate_series(50, 80, 5) limits (limit_mph)
LEFT JOIN passes ON n_segs = 5 AND avg_spd >= limit_mph
GROUP BY ALL
