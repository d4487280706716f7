SELECT customer_id, count(*) AS row_count, count(DISTINCT order_id) AS order_count, sum(amount)::DOUBLE AS total_spend,
       min(date_id) // 100 AS first_month, max(date_id) // 100 AS last_month
FROM sold_items
GROUP BY customer_id
