-- uses: parsed_lines
SELECT * EXCLUDE (file_name), time::BIGINT * 1000 AS event_ms FROM parsed_lines
