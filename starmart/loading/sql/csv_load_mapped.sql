WITH named AS (
    SELECT table_name, file_name, line_no, map(names, fields) AS record
    FROM split_lines
    JOIN product_headers USING (file_name)
    WHERE NOT is_header AND len(offenders) = 0 AND len(fields) = len(names)
), misfits AS (
    SELECT file_name, line_no
    FROM (SELECT *, record[column_name] AS field FROM named JOIN warehouse_columns USING (table_name))
    WHERE (NOT regexp_full_match(field, spelling) OR field IS NOT NULL AND CASE kind
        WHEN 'int' THEN try_cast(field AS INT) IS NULL
        WHEN 'double' THEN NOT coalesce(isfinite(try_cast(field AS DOUBLE)), false)
    END)
)
SELECT file_name, record['product_id'] AS product_id,
       record['product_category_pt'] AS product_category_pt, record['product_category_en'] AS product_category_en,
       record['product_weight_g']::DOUBLE AS product_weight_g, record['product_length_cm']::DOUBLE AS product_length_cm,
       record['product_height_cm']::DOUBLE AS product_height_cm, record['product_width_cm']::DOUBLE AS product_width_cm,
       record['product_photos_qty']::INT AS product_photos_qty
FROM named
ANTI JOIN misfits USING (file_name, line_no)
