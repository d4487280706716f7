SELECT order_id, order_item_id, customer_id, product_id, seller_id, order_status, order_purchase_timestamp,
       shipping_deadline, price + freight_value AS total_value
FROM typed_items
JOIN clean_orders USING (order_id)
WHERE shipping_deadline BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 720 HOUR
