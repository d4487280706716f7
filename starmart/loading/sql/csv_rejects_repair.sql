WITH refused AS MATERIALIZED (
    SELECT row_number() OVER () AS line, * FROM judged_lines WHERE reason IS NOT NULL
), mended AS (
    SELECT line, kind, spelling, refused.column_name = declared.column_name AS was_blamed, CASE kind
        -- Without lookarounds, one pass removes only every second thousands comma.
        WHEN 'double' THEN regexp_replace(regexp_replace(regexp_replace(
            fields[place], '\p{Sc}', '', 'g'), '(\d),(\d{3})(\D|$)', '\1;\2\3', 'g'), '(\d),(\d{3})(\D|$)', '\1;\2\3', 'g')
        WHEN 'int' THEN regexp_replace(fields[place], '\.0*[[:space:]]*$', '')
        ELSE fields[place] END AS marked,
        CASE WHEN contains(fields[place], ';') THEN marked ELSE replace(marked, ';', '') END AS field
    FROM refused
    JOIN warehouse_columns AS declared USING (table_name)
    WHERE reason = 'bad_value' AND kind <> '' AND fields[place] IS NOT NULL
), repairs AS (
    SELECT line, max(try_cast(field AS DOUBLE)) FILTER (was_blamed) AS new_value
    FROM mended
    GROUP BY line
    HAVING bool_and(regexp_full_match(field, spelling) AND CASE kind
        WHEN 'int' THEN try_cast(field AS INT) IS NOT NULL
        WHEN 'double' THEN coalesce(isfinite(try_cast(field AS DOUBLE)), false)
        ELSE try_cast(trim(field) AS TIMESTAMP) IS NOT NULL
    END)
)
SELECT table_name, file_name, column_name, line_text, new_value IS NOT NULL AS repaired, new_value
FROM refused
LEFT JOIN repairs USING (line)
