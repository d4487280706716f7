WITH once AS (
    SELECT year, month, count(*) AS rows_once, coalesce(sum(amount), 0) AS revenue_once
    FROM (SELECT DISTINCT * FROM delivered_items)
    GROUP BY year, month
)
SELECT year, month, count(*) AS fact_rows, count(*) - rows_once AS repeated_rows,
       coalesce(sum(amount), 0)::DOUBLE AS revenue,
       (coalesce(sum(amount), 0) - revenue_once)::DOUBLE AS repeated_revenue
FROM delivered_items
JOIN once USING (year, month)
GROUP BY year, month, rows_once, revenue_once
