SELECT customer_state, revenue::DOUBLE AS total_revenue, orders AS order_count, customers AS customer_count,
       revenue::DOUBLE / valued_items AS avg_order_value, score AS avg_review_score
FROM state_totals
ORDER BY revenue DESC NULLS LAST, customer_state NULLS LAST
LIMIT 10
