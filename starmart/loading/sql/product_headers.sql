-- Each product file's header names, and those among them that are unknown or repeated.
SELECT file_name, line_text AS header, fields AS names,
       [fields[i] FOR i IN generate_series(1, len(fields))
        IF NOT coalesce(list_contains(known, fields[i]), false) OR list_position(fields, fields[i]) < i] AS offenders
FROM split_lines
JOIN (SELECT table_name, list(column_name) AS known FROM warehouse_columns GROUP BY table_name) USING (table_name)
WHERE table_name = 'dim_product' AND is_header
