WITH dimensions (dimension, key_name, fact_place) AS (
    VALUES ('dim_customer', 'customer_id', 3), ('dim_product', 'product_id', 4),
           ('dim_seller', 'seller_id', 5), ('dim_date', 'date_id', 6)
), loaded_keys AS (
    SELECT dimension, table_name = 'fact_orders' AS in_fact, fields[if(in_fact, fact_place, 1)] AS written,
           if(dimension = 'dim_date', try_cast(written AS INT)::VARCHAR, written) AS key
    FROM judged_lines
    JOIN dimensions ON table_name IN (dimension, 'fact_orders')
    WHERE reason IS NULL
), declared AS (
    SELECT dimension, key, count(*) AS n FROM loaded_keys WHERE NOT in_fact GROUP BY ALL
), orphans AS (
    SELECT dimension FROM loaded_keys ANTI JOIN declared USING (dimension, key) WHERE in_fact AND key IS NOT NULL
)
SELECT dimension AS table_name, 'null_key' AS check_name, coalesce(max(n) FILTER (key IS NULL), 0) AS violations
FROM dimensions LEFT JOIN declared USING (dimension) GROUP BY dimension
UNION ALL
SELECT dimension, 'repeated_key', count(key) FILTER (n > 1)
FROM dimensions LEFT JOIN declared USING (dimension) GROUP BY dimension
UNION ALL
SELECT 'fact_orders', 'orphan_' || key_name, count(orphans.dimension)
FROM dimensions LEFT JOIN orphans ON orphans.dimension = dimensions.dimension GROUP BY key_name
