SELECT grouping(year, customer_state, product_category_en)::INT AS level, year, customer_state, product_category_en,
       count(*) AS item_count, count(DISTINCT order_id) AS order_count, sum(amount)::DOUBLE AS revenue
FROM delivered_items
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
GROUP BY CUBE (year, customer_state, product_category_en)
HAVING count(*) > 0
