WITH records AS (
    SELECT 'raw_orders' AS table_name, order_id AS key_value, [*COLUMNS(*)] AS cells FROM raw_orders
    UNION ALL SELECT 'raw_customers', customer_id, [*COLUMNS(*)] FROM raw_customers
    UNION ALL SELECT 'raw_sellers', seller_id, [*COLUMNS(*)] FROM raw_sellers
    UNION ALL SELECT 'raw_products', product_id, [*COLUMNS(*)] FROM raw_products
), disputed AS (
    SELECT table_name, key_value, ordinal_position, column_name,
           count(*) AS row_count, count(DISTINCT cells) AS version_count
    FROM records
    JOIN information_schema.columns USING (table_name)
    WHERE key_value IS NOT NULL
    GROUP BY table_name, key_value, ordinal_position, column_name
    HAVING count(DISTINCT [cells[ordinal_position]]) > 1
)
SELECT table_name, key_value, row_count, version_count,
       string_agg(column_name, ',' ORDER BY ordinal_position) AS differing_columns
FROM disputed
GROUP BY table_name, key_value, row_count, version_count
