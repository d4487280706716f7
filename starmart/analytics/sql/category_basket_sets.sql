WITH RECURSIVE contents AS (
    SELECT order_id, category, count(DISTINCT order_id) OVER () AS baskets
    FROM (
        SELECT DISTINCT order_id, product_category_en AS category
        FROM delivered_items
        JOIN dim_product USING (product_id)
        WHERE product_category_en IS NOT NULL
    )
), frequent (order_id, categories, baskets) AS (
    SELECT DISTINCT order_id, []::VARCHAR[], baskets FROM contents
    UNION ALL
    SELECT frequent.order_id, list_append(categories, category), frequent.baskets
    FROM frequent
    JOIN contents ON contents.order_id = frequent.order_id AND coalesce(category > categories[-1], true)
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest(3, frequent.baskets / 2000)
)
SELECT categories, len(categories)::INT AS set_size, count(*) AS order_count, count(*) / max(baskets) AS support
FROM frequent
WHERE len(categories) > 0
GROUP BY categories
