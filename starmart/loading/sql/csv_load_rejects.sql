SELECT table_name, file_name, reason, column_name, line_text
FROM judged_lines
WHERE reason IS NOT NULL
