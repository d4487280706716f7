SELECT product_id, product_category_name,
       CASE WHEN isfinite(COLUMNS('_(g|cm)$')) THEN COLUMNS('_(g|cm)$') END,
       product_photos_qty
FROM (
    SELECT product_id, product_category_name,
           try_cast(regexp_extract(COLUMNS('_(g|cm)$'),
               '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE),
           try_cast(regexp_extract(product_photos_qty, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT)
               AS product_photos_qty
    FROM raw_products
)
