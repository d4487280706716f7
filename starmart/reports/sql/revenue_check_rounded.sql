SELECT customer_state, orders, customers, round(revenue, 2)::DOUBLE AS revenue,
       round((totals.revenue / valued_items)::DECIMAL(38, 10), 2)::DOUBLE AS avg_order_value,
       round(score::DECIMAL(38, 10), 2)::DOUBLE AS avg_review_score
FROM state_totals AS totals
ORDER BY 4 DESC NULLS LAST, customer_state NULLS LAST
LIMIT 10
