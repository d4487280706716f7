SELECT year, product_category_en,
       (row_number() OVER (PARTITION BY year, product_category_en ORDER BY sum(amount) DESC, product_id))::INT
           AS position,
       product_id, count(*) AS units, sum(amount)::DOUBLE AS revenue,
       sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY year, product_category_en), 0) AS revenue_share
FROM delivered_items
JOIN dim_product USING (product_id)
WHERE amount IS NOT NULL AND product_category_en IS NOT NULL
GROUP BY year, product_category_en, product_id
QUALIFY position <= 10
