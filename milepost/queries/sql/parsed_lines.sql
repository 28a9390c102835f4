-- uses: checked_lines
SELECT line_id, file_name,
       TRY_CAST(fields[1] AS INT) AS time, TRY_CAST(fields[2] AS INT) AS vid,
       TRY_CAST(fields[3] AS INT) AS spd, TRY_CAST(fields[4] AS INT) AS xway,
       TRY_CAST(fields[5] AS INT) AS lane, TRY_CAST(fields[6] AS INT) AS dir,
       TRY_CAST(fields[7] AS INT) AS seg, TRY_CAST(fields[8] AS INT) AS pos
FROM checked_lines
WHERE status = 'ok'
