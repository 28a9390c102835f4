SELECT file_name, line FROM report_lines
