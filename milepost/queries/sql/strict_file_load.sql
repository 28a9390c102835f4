-- uses: checked_lines
SELECT file_name, count(*) AS n_lines, count(*) FILTER (status <> 'ok') AS n_bad,
       min(line_id) FILTER (status <> 'ok') AS first_bad_line_id,
       n_bad = 0 AS accepted, if(n_bad = 0, n_lines, 0) AS n_loaded
FROM checked_lines
GROUP BY file_name
