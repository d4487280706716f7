SELECT * REPLACE (
    nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id, nullif(product_id, '') AS product_id,
    nullif(seller_id, '') AS seller_id, nullif(order_status, '') AS order_status,
    nullif(payment_type, '') AS payment_type
)
FROM fact_orders
