-- Wrapping the key in a list makes null count as a value.
SELECT 'fact_orders' AS source, count(DISTINCT [customer_id]) AS distinct_customers FROM fact_orders
UNION ALL
SELECT 'dim_customer', count(DISTINCT [customer_id]) FROM dim_customer
