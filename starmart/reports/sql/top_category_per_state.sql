SELECT customer_state,
       first(product_category_en ORDER BY revenue DESC NULLS LAST, product_category_en) AS product_category_en,
       max(revenue)::DOUBLE AS category_revenue
FROM (
    SELECT customer_state, product_category_en, sum(amount) AS revenue
    FROM delivered_items
    JOIN dim_customer USING (customer_id)
    JOIN dim_product USING (product_id)
    WHERE product_category_en IS NOT NULL
    GROUP BY ALL
)
GROUP BY customer_state
ORDER BY category_revenue DESC NULLS LAST, customer_state NULLS LAST
