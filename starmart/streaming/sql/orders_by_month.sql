SELECT *, year(order_purchase_timestamp)::INT AS year, month(order_purchase_timestamp)::INT AS month
FROM clean_orders
