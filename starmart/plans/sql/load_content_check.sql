-- A CSV load changes nothing but text that spells null. In a key, that shows in every column of its table.
WITH records AS (
    SELECT 'dim_customer' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells FROM dim_customer
    UNION ALL SELECT 'dim_product', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_product
    UNION ALL SELECT 'dim_seller', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_seller
    UNION ALL SELECT 'dim_date', [UNPACK(COLUMNS(*)::VARCHAR)] FROM dim_date
    UNION ALL SELECT 'fact_orders', [UNPACK(COLUMNS(*)::VARCHAR)] FROM fact_orders
)
SELECT table_name, column_name, count(cells[place]) AS expected_values,
       count(*) FILTER (cells[place] NOT IN ('', 'NULL', 'null')) AS actual_values,
       expected_values = actual_values AND count(*) FILTER (cells[1] IN ('', 'NULL', 'null')) = 0 AS intact
FROM warehouse_columns
LEFT JOIN records USING (table_name)
GROUP BY table_name, column_name
