-- uses: parsed_lines
SELECT file_name, floor(time / 3600)::INT AS hour_no, count(*) AS n_reports,
       min(time) AS first_time, max(time) AS last_time, sum(spd)::BIGINT AS spd_sum
FROM parsed_lines
GROUP BY ALL
