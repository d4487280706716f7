-- Every data line, matched to its table by position. The reason is null for a line that loads.
WITH misfits AS (
    SELECT file_name, line_no, arg_min(column_name, place) AS column_name
    FROM (SELECT *, fields[place] AS field FROM split_lines JOIN warehouse_columns USING (table_name))
    WHERE len(fields) = width AND kind <> '' AND (NOT regexp_full_match(field, spelling) OR field IS NOT NULL AND CASE kind
        WHEN 'int' THEN try_cast(field AS INT) IS NULL
        WHEN 'double' THEN NOT coalesce(isfinite(try_cast(field AS DOUBLE)), false)
        ELSE try_cast(trim(field) AS TIMESTAMP) IS NULL
    END)
    GROUP BY file_name, line_no
)
SELECT table_name, file_name, line_text, fields, column_name,
       CASE WHEN len(fields) IS DISTINCT FROM width THEN 'malformed'
            WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason
FROM split_lines
JOIN (SELECT DISTINCT table_name, width FROM warehouse_columns) USING (table_name)
LEFT JOIN misfits USING (file_name, line_no)
WHERE NOT is_header
