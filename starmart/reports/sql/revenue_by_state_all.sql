SELECT customer_state, sum(amount)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS order_count,
       sum(amount)::DOUBLE / count(amount) AS avg_order_value, avg(review_score) AS avg_review_score
FROM sold_items
JOIN dim_customer USING (customer_id)
GROUP BY customer_state
ORDER BY sum(amount) DESC NULLS LAST, customer_state NULLS LAST
LIMIT 10
