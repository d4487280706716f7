SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state
FROM raw_sellers
QUALIFY row_number() OVER (
    PARTITION BY seller_id
    ORDER BY seller_zip_code_prefix NULLS FIRST, seller_city NULLS FIRST, seller_state NULLS FIRST
) = 1
