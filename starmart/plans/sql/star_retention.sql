WITH sales AS (
    SELECT order_id, customer_id, amount, order_purchase_timestamp < '2022-09-15' AS expired FROM sold_items
), placed AS (
    SELECT 'fact_orders' AS table_name, order_id AS id, amount, expired FROM sales
    UNION ALL
    SELECT 'dim_date', date_id::VARCHAR, NULL, full_date < '2022-09-15' FROM dim_date
    UNION ALL
    SELECT 'dim_customer', customer_id, NULL, coalesce(bool_and(expired), false)
    FROM dim_customer LEFT JOIN sales USING (customer_id)
    GROUP BY customer_id
)
SELECT store, table_name, count(placed.expired) AS row_count,
       count(DISTINCT [id]) FILTER (placed.expired IS NOT NULL) AS key_count, sum(amount)::DOUBLE AS total_value
FROM (
    SELECT *, unnest(['fact_orders', 'dim_date', 'dim_customer']) AS table_name
    FROM (VALUES ('live', false), ('archive', true)) AS stores (store, expired)
)
LEFT JOIN placed USING (table_name, expired)
GROUP BY store, table_name
