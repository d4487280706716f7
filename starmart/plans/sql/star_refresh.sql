WITH sales AS (
    SELECT customer_id, order_status, order_purchase_timestamp::DATE AS full_date, 1 AS sold,
           CASE WHEN order_status = 'delivered' THEN (price + freight_value)::DECIMAL(18, 4) END AS amount
    FROM clean_items
    JOIN orders_upsert USING (order_id)
), accounts AS (
    SELECT customer_id, customer_state FROM dim_customer_upsert
    UNION
    SELECT customer_id, NULL FROM sales ANTI JOIN dim_customer_upsert USING (customer_id) WHERE customer_id IS NOT NULL
), days AS (
    SELECT DISTINCT order_purchase_timestamp::DATE AS full_date FROM orders_upsert
)
SELECT 'fact_orders' AS table_name, order_status AS segment, count(*) AS row_count, count(*) AS fact_rows,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM sales
GROUP BY 2
UNION ALL
SELECT 'dim_customer', customer_state, count(DISTINCT [customer_id]), count(sold), coalesce(sum(amount), 0)::DOUBLE
FROM accounts LEFT JOIN sales USING (customer_id)
GROUP BY 2
UNION ALL
SELECT 'dim_date', strftime(full_date, '%Y-%m'), count(DISTINCT full_date), count(sold), coalesce(sum(amount), 0)::DOUBLE
FROM days LEFT JOIN sales USING (full_date)
GROUP BY 2
