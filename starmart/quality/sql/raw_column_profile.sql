SELECT table_name, column_name, count(cells.column_name) AS row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INT AS max_length
FROM information_schema.columns
LEFT JOIN (
    SELECT 'raw_orders' AS table_name, *
    FROM raw_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_items' AS table_name, *
    FROM raw_order_items UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_payments' AS table_name, *
    FROM raw_payments UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_reviews' AS table_name, *
    FROM raw_reviews UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers' AS table_name, *
    FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_sellers' AS table_name, *
    FROM raw_sellers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products' AS table_name, *
    FROM raw_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_category_translation' AS table_name, *
    FROM raw_category_translation UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
) AS cells USING (table_name, column_name)
WHERE starts_with(table_name, 'raw_') AND table_name <> 'raw_geolocation'
GROUP BY table_name, column_name
