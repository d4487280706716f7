SELECT order_id, min(order_purchase_timestamp) AS purchased_at,
       count(*) FILTER (order_status = 'delivered') > 0 AS is_delivered, count(*) AS item_count,
       count(DISTINCT product_id) AS product_count, count(DISTINCT seller_id) AS seller_count,
       sum(amount)::DOUBLE AS order_value, max(delivery_days) AS delivery_days, total_payment_value, review_score
FROM sold_items
GROUP BY order_id, total_payment_value, review_score
