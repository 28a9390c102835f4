-- uses: reports
WITH stretches AS (
  SELECT range::INT AS first_seg FROM range(96)
), gaps AS (
  SELECT *,
         time::BIGINT - lag(time) OVER (PARTITION BY first_seg, vid, xway, dir ORDER BY time) AS gap
  FROM reports JOIN stretches ON seg BETWEEN first_seg AND first_seg + 4
), numbered AS (
  SELECT *, count(*) FILTER (gap > 31) OVER (PARTITION BY first_seg, vid, xway, dir ORDER BY time)
              AS pass_no
  FROM gaps
), complete AS (
  SELECT first_seg, avg(spd) AS avg_spd
  FROM numbered
  GROUP BY first_seg, vid, xway, dir, pass_no
  HAVING count(DISTINCT seg) = 5
)
SELECT first_seg, count(avg_spd) AS n_complete, count(*) FILTER (avg_spd >= 60) AS n_fines,
       rank() OVER (ORDER BY n_fines DESC)::INT AS place
FROM stretches LEFT JOIN complete USING (first_seg)
GROUP BY first_seg
