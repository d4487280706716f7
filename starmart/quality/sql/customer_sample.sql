SELECT 'dim_customer sample:' AS info, *
FROM dim_customer
ORDER BY customer_id NULLS FIRST
LIMIT 3
