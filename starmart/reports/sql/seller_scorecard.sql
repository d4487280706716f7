SELECT seller_id, seller_state, sum(amount)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS order_count,
       round(avg(review_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_review_score,
       round(avg(delivery_days)::DECIMAL(38, 10), 1)::DOUBLE AS avg_delivery_days,
       (rank() OVER (ORDER BY sum(amount) DESC NULLS LAST))::INT AS revenue_rank
FROM delivered_items
JOIN dim_seller USING (seller_id)
WHERE review_score IS NOT NULL
GROUP BY seller_id, seller_state
QUALIFY order_count >= 100
ORDER BY revenue_rank, seller_id
LIMIT 20
