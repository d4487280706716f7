WITH RECURSIVE arcs AS (
    SELECT source, target, pair_orders / sum(pair_orders) OVER (PARTITION BY source) AS flow,
           count(DISTINCT source) OVER () AS n
    FROM (
        SELECT product_a AS source, product_b AS target, pair_orders FROM products_bought_together
        UNION ALL
        SELECT product_b, product_a, pair_orders FROM products_bought_together
    )
), scores (step, product_id, neighbour_count, score) AS (
    SELECT 0, source, count(*), 1 / max(n) FROM arcs GROUP BY source
    UNION ALL
    SELECT step + 1, target, count(*), 0.15::DOUBLE / max(n) + 0.85::DOUBLE * sum(score * flow)
    FROM scores
    JOIN arcs ON arcs.source = scores.product_id
    WHERE step < 20
    GROUP BY step, target
)
SELECT product_id, neighbour_count, score FROM scores WHERE step = 20
