-- uses: stop_episodes
WITH RECURSIVE stops AS (
  SELECT *, struct_pack(vid, xway, dir, pos, start_time) AS stop FROM stop_episodes
), parents AS (
  SELECT s.stop,
         first(c.stop ORDER BY c.start_time DESC, abs(c.pos::BIGINT - s.pos), c.vid) AS parent
  FROM stops s
  JOIN stops c
    ON c.xway = s.xway AND c.dir = s.dir AND c.vid <> s.vid
   AND c.start_time < s.start_time AND c.end_time >= s.start_time
  WHERE s.dir IN (0, 1) AND (c.pos::BIGINT - s.pos) * if(s.dir = 0, 1, -1) BETWEEN 0 AND 10560
  GROUP BY s.stop
), traced AS (
  SELECT stop, stop AS root, 0 AS depth FROM stops ANTI JOIN parents USING (stop)
  UNION ALL
  SELECT p.stop, root, depth + 1 FROM traced t JOIN parents p ON p.parent = t.stop
)
SELECT stop.*, root.vid AS root_vid, root.pos AS root_pos, root.start_time AS root_start_time, depth
FROM traced
