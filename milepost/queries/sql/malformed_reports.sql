-- uses: checked_lines
SELECT line_id, file_name, line, status FROM checked_lines WHERE status <> 'ok'
