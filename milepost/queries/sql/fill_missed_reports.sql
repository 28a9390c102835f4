-- uses: reports
WITH gaps AS (
  SELECT vid, xway, dir,
         struct_pack(time := time::BIGINT, pos := pos::BIGINT, spd := spd::BIGINT) AS a,
         lead(a) OVER (PARTITION BY vid, xway, dir ORDER BY time, pos, spd) AS b
  FROM reports
), missed AS (
  SELECT *, unnest(generate_series(a.time + 30, b.time - 15, 30)) AS due
  FROM gaps
  WHERE b.time - a.time BETWEEN 45 AND 150
)
SELECT vid, xway, dir, due::INT AS time,
       a.pos + (b.pos - a.pos) * (due - a.time) / (b.time - a.time) AS est_pos,
       a.spd + (b.spd - a.spd) * (due - a.time) / (b.time - a.time) AS est_spd
FROM missed
