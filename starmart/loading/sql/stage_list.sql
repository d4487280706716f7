SELECT file_name, sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
       nullif(regexp_extract(file_name, '^(dim_customer|dim_product|dim_seller|dim_date|fact_orders).*\.csv$', 1), '')
           AS table_name
FROM staged_lines
GROUP BY file_name
