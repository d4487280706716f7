SELECT files.table_name, file_name, count(line_text) - count(reason) AS loaded, count(reason) AS rejected
FROM stage_list AS files
LEFT JOIN judged_lines USING (file_name)
WHERE files.table_name IS NOT NULL
GROUP BY files.table_name, file_name
