SELECT product_id, own::DOUBLE AS revenue, position, so_far / total AS cumulative_share,
       CASE WHEN (so_far - own) * 100 < total * 80 THEN 'A'
            WHEN (so_far - own) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT product_id, own, row_number() OVER falling AS position, sum(own) OVER falling AS so_far,
           sum(own) OVER () AS total
    FROM (
        SELECT product_id, sum(amount) AS own
        FROM delivered_items
        WHERE product_id IS NOT NULL AND total_value > 0
        GROUP BY product_id
    )
    WINDOW falling AS (ORDER BY own DESC, product_id)
)
