-- uses: reports
WITH gaps AS (
  SELECT *,
         time::BIGINT - lag(time) OVER (PARTITION BY zone_id, vid, xway, dir ORDER BY time) AS gap
  FROM reports JOIN control_zones ON seg BETWEEN first_seg AND last_seg
), numbered AS (
  SELECT *, count(*) FILTER (gap > 31) OVER (PARTITION BY zone_id, vid, xway, dir ORDER BY time)
              AS pass_no,
         if(seg = first_seg, time, NULL) AS at_west, if(seg = last_seg, time, NULL) AS at_east
  FROM gaps
), fined AS (
  SELECT zone_id, vid, xway, dir, avg(spd) AS avg_spd,
         if(dir = 1, max(at_west), min(at_west)) AS west,
         if(dir = 0, max(at_east), min(at_east)) AS east
  FROM numbered
  GROUP BY zone_id, first_seg, last_seg, limit_mph, vid, xway, dir, pass_no
  HAVING count(DISTINCT seg) = last_seg::BIGINT - first_seg + 1 AND avg(spd) >= limit_mph
)
SELECT zone_id, least(west, east) AS time1, greatest(west, east) AS time2, vid, xway, dir, avg_spd
FROM fined
