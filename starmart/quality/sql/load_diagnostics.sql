SELECT 'row_count' AS check_name, table_name AS subject, row_count AS n FROM table_row_counts
UNION ALL SELECT 'status', * FROM status_distribution
UNION ALL SELECT 'distinct_customers', * FROM key_cardinality
UNION ALL SELECT 'filled', unnest(['customer_id', 'product_id', 'seller_id', 'date_id']),
                 unnest([with_customer_id, with_product_id, with_seller_id, with_date_id]) FROM null_profile
UNION ALL SELECT 'joined', 'dim_customer', joined_records FROM join_coverage
