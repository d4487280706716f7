SELECT customer_state, sum(amount) AS revenue, count(amount) AS valued_items, avg(review_score) AS score,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM delivered_items
JOIN dim_customer USING (customer_id)
GROUP BY ALL
