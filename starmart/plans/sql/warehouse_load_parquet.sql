WITH overlong (table_name) AS (
    SELECT 'dim_customer' FROM dim_customer
    WHERE length(customer_id) > 50 OR length(customer_unique_id) > 50 OR length(customer_zip_code_prefix) > 10
       OR length(customer_city) > 100 OR length(customer_state) > 10
    UNION ALL
    SELECT 'dim_product' FROM dim_product
    WHERE length(product_id) > 50 OR length(product_category_pt) > 100 OR length(product_category_en) > 100
    UNION ALL
    SELECT 'dim_seller' FROM dim_seller
    WHERE length(seller_id) > 50 OR length(seller_zip_code_prefix) > 10
       OR length(seller_city) > 100 OR length(seller_state) > 10
    UNION ALL
    SELECT 'fact_orders' FROM fact_orders
    WHERE length(order_id) > 50 OR length(customer_id) > 50 OR length(product_id) > 50 OR length(seller_id) > 50
       OR length(order_status) > 20 OR length(payment_type) > 50
)
SELECT table_name, row_count - coalesce(refused, 0) AS loaded, coalesce(refused, 0) AS rejected
FROM table_row_counts
LEFT JOIN (SELECT table_name, count(*) AS refused FROM overlong GROUP BY table_name) USING (table_name)
