SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM raw_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY customer_unique_id NULLS FIRST, customer_zip_code_prefix NULLS FIRST,
             customer_city NULLS FIRST, customer_state NULLS FIRST
) = 1
