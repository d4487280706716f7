SELECT count(*) FILTER (customer_id IN (SELECT customer_id FROM dim_customer)) AS joined_records
FROM fact_orders
