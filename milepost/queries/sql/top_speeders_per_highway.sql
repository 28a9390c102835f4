-- uses: speed_fines
SELECT xway, dir,
       row_number() OVER (PARTITION BY xway, dir ORDER BY n_fines DESC, max_spd DESC, vid)::INT
         AS place,
       vid, n_fines, max_spd
FROM (SELECT xway, dir, vid, count(*) AS n_fines, max(spd) AS max_spd FROM speed_fines GROUP BY ALL)
QUALIFY place <= 10
