-- uses: trips
SELECT xway, dir, entry_seg, exit_seg, count(*) AS n_trips, count(DISTINCT vid) AS n_vehicles,
       avg(end_time::BIGINT - start_time) AS mean_seconds
FROM trips
WHERE entered AND exited
GROUP BY ALL
