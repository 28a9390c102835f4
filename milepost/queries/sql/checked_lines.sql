-- Every raw line with its fields and status.
SELECT *,
       CASE
         WHEN len(fields) <> 8 THEN 'wrong_arity'
         WHEN list_bool_and([regexp_full_match(field, '[+-]?[0-9]+')
                             AND TRY_CAST(field AS INT) IS NOT NULL FOR field IN fields]) THEN 'ok'
         ELSE 'bad_integer'
       END AS status
FROM (SELECT *, string_split(rtrim(line, ','), ',') AS fields FROM report_lines)
