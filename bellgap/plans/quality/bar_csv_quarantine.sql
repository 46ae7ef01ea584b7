SELECT file_path, line_no, line_text, reason
FROM checked_lines
WHERE reason IS NOT NULL AND NOT (reason = 'header' AND line_no = 1)
