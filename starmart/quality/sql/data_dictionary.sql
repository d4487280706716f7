SELECT table_name, place::INT AS position, column_name,
       CASE kind WHEN '' THEN 'string' WHEN 'timestamp' THEN 'timestamp_ntz' ELSE kind END AS data_type,
       count(fields) AS row_count, count(fields[place]) AS filled
FROM warehouse_columns
LEFT JOIN (SELECT table_name, fields FROM judged_lines WHERE reason IS NULL) USING (table_name)
GROUP BY table_name, place, column_name, kind
