-- uses: speed_fines
WITH RECURSIVE scenes AS (
  SELECT DISTINCT vid, xway, dir, seg, floor(time / 60) AS minute_no FROM speed_fines
), partners AS (
  SELECT a.vid, b.vid AS partner
  FROM scenes a JOIN scenes b USING (xway, dir, seg, minute_no)
  WHERE a.vid <> b.vid
  GROUP BY ALL
  HAVING count(DISTINCT minute_no) >= 5
), reached AS (
  SELECT vid, vid AS member FROM partners
  UNION
  SELECT r.vid, p.partner FROM reached r JOIN partners p ON p.vid = r.member
)
SELECT vid, n_partners, min(member) AS group_vid, count(DISTINCT member) AS group_size
FROM reached JOIN (SELECT vid, count(*) AS n_partners FROM partners GROUP BY vid) USING (vid)
GROUP BY ALL
