SELECT cohort::TIMESTAMP AS cohort_month, first(buyers) OVER ageing AS cohort_size,
       date_diff('month', cohort, active)::INT AS months_since_first_order, buyers AS buyer_count,
       round((100 * buyers / cohort_size)::DECIMAL(38, 10), 2)::DOUBLE AS retention_rate_pct,
       coalesce(sum(sold) OVER ageing, 0)::DOUBLE / cohort_size AS revenue_per_buyer
FROM (
    SELECT cohort, active, count(DISTINCT customer_unique_id) AS buyers, sum(amount) AS sold
    FROM (
        SELECT customer_unique_id, amount, date_trunc('month', order_purchase_timestamp) AS active,
               date_trunc('month', min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id)) AS cohort
        FROM buyer_items
    )
    GROUP BY ALL
)
WINDOW ageing AS (PARTITION BY cohort ORDER BY active)
