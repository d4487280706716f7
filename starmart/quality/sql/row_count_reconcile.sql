SELECT table_name, expected, row_count AS actual, row_count - expected AS difference, row_count = expected AS ok
FROM table_row_counts
JOIN (VALUES
    ('dim_customer', (SELECT count(*) FROM raw_customers)),
    ('dim_product', (SELECT count(*) FROM raw_products)),
    ('dim_seller', (SELECT count(*) FROM raw_sellers)),
    ('dim_date', (SELECT count(DISTINCT date_id) FROM fact_orders)),
    ('fact_orders', (SELECT count(*) FROM raw_order_items))
) AS sources (table_name, expected) USING (table_name)
