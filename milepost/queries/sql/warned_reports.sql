-- Every pair of a report and an alert that warns it.
-- uses: reports, accidents
SELECT r.arrival_no, r.vid, r.xway, r.dir, r.time,
       a.vid AS accident_vid, a.pos AS accident_pos, a.time2 AS alert_time,
       abs(a.pos::BIGINT - r.pos)::INT AS distance
FROM reports r
JOIN (SELECT *, unnest(generate_series(time2::BIGINT + 1, time2::BIGINT + 60)) AS warns_at
      FROM accidents) a
  ON a.xway = r.xway AND a.dir = r.dir AND a.warns_at = r.time
WHERE a.vid <> r.vid AND r.dir IN (0, 1)
  AND (a.pos::BIGINT - r.pos) * if(r.dir = 0, 1, -1) BETWEEN 0 AND 26400
