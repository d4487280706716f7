SELECT seller_state, customer_state, count(*) AS item_count, avg(delivery_days) AS avg_delivery_days,
       list_sort(list(delivery_days))[(9 * count(*) + 9) // 10] AS p90_delivery_days,
       avg(is_late::INT) AS late_share,
       avg(review_score) FILTER (is_late) AS avg_score_late,
       avg(review_score) FILTER (NOT is_late) AS avg_score_on_time
FROM (
    SELECT *, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    FROM delivered_items
    WHERE delivery_days >= 0
)
JOIN dim_seller USING (seller_id)
JOIN dim_customer USING (customer_id)
GROUP BY seller_state, customer_state
