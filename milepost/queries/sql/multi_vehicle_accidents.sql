-- An incident begins with a stop that begins while no earlier stop at its spot still lasts.
-- uses: stop_episodes
WITH beginnings AS (
  SELECT DISTINCT xway, dir, pos, start_time AS begun
  FROM stop_episodes s
  WHERE NOT EXISTS (
    SELECT 1 FROM stop_episodes e
    WHERE (e.xway, e.dir, e.pos) = (s.xway, s.dir, s.pos)
      AND e.start_time < s.start_time AND e.end_time >= s.start_time
  )
)
SELECT s.xway, s.dir, s.pos, begun AS start_time, max(end_time) AS end_time, count(*) AS n_stops,
       count(DISTINCT vid) AS n_vehicles, list(DISTINCT vid ORDER BY vid) AS vids
FROM stop_episodes s
ASOF JOIN beginnings b
  ON s.xway = b.xway AND s.dir = b.dir AND s.pos = b.pos AND s.start_time >= b.begun
GROUP BY s.xway, s.dir, s.pos, begun
HAVING n_vehicles >= 2
