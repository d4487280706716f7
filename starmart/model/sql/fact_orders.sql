SELECT order_id, order_item_id, customer_id, product_id, seller_id,
       strftime(order_purchase_timestamp, '%Y%m%d')::INT AS date_id,
       order_status, order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
       price, freight_value, price + freight_value AS total_value,
       payment_type, total_payment_value, total_installments, review_score,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS delivery_days,
       year(order_purchase_timestamp)::INT AS year, month(order_purchase_timestamp)::INT AS month
FROM clean_items
JOIN clean_orders USING (order_id)
LEFT JOIN payments_per_order USING (order_id)
LEFT JOIN reviews_per_order USING (order_id)
