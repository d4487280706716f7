-- The rounded revenue check after a load has turned the spellings of null into nulls.
SELECT CASE WHEN customers.customer_state NOT IN ('', 'NULL', 'null') THEN customers.customer_state END
           AS customer_state,
       count(DISTINCT order_id) FILTER (order_id NOT IN ('NULL', 'null')) AS orders,
       count(DISTINCT customer_id) AS customers,
       round(sum(amount), 2)::DOUBLE AS revenue,
       round(avg(amount)::DECIMAL(38, 10), 2)::DOUBLE AS avg_order_value,
       round(avg(review_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_review_score
FROM delivered_items
JOIN dim_customer AS customers USING (customer_id)
WHERE customer_id NOT IN ('', 'NULL', 'null') AND order_id <> ''
GROUP BY 1
ORDER BY 4 DESC NULLS LAST, 1 NULLS LAST
LIMIT 10
