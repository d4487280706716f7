SELECT product_id, product_category_name AS product_category_pt, product_category_name_english AS product_category_en,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm, product_photos_qty
FROM clean_products
LEFT JOIN raw_category_translation USING (product_category_name)
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_category_name NULLS FIRST, product_category_name_english NULLS FIRST,
             product_weight_g NULLS FIRST, product_length_cm NULLS FIRST, product_height_cm NULLS FIRST,
             product_width_cm NULLS FIRST, product_photos_qty NULLS FIRST
) = 1
