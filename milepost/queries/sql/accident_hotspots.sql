-- uses: stop_episodes, reports
SELECT xway, dir, seg, count(*) AS n_stops,
       sum(end_time::BIGINT - start_time)::BIGINT AS stopped_seconds,
       n_vehicles, n_stops / n_vehicles AS stops_per_vehicle,
       rank() OVER (PARTITION BY xway ORDER BY n_stops DESC)::INT AS place
FROM stop_episodes
JOIN (SELECT xway, dir, seg, count(DISTINCT vid) AS n_vehicles FROM reports GROUP BY ALL)
  USING (xway, dir, seg)
GROUP BY xway, dir, seg, n_vehicles
