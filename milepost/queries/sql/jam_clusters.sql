-- Each cell hands its place to all cells that it can reach; a jam is named by the least place.
-- uses: cells
WITH RECURSIVE jammed AS (
  SELECT *, struct_pack(xway, dir, start_time := window_start, start_seg := seg) AS place
  FROM cells
  WHERE congested
), touching AS (
  SELECT a.place, b.place AS neighbour
  FROM jammed a JOIN jammed b USING (xway, dir)
  WHERE abs(a.seg::BIGINT - b.seg) <= 1 AND abs(a.window_start - b.window_start) <= 300
), reached AS (
  SELECT place, place AS origin FROM jammed
  UNION
  SELECT neighbour, origin FROM reached JOIN touching USING (place) WHERE origin < neighbour
)
SELECT jam.*, max(window_start) + 300 AS end_time, min(seg) AS min_seg, max(seg) AS max_seg,
       count(*) AS n_cells, sum(n_reports)::BIGINT AS n_reports
FROM jammed JOIN (SELECT place, min(origin) AS jam FROM reached GROUP BY place) USING (place)
GROUP BY jam
