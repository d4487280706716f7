SELECT cohort::TIMESTAMP AS cohort_month,
       first(count(*)) OVER (PARTITION BY cohort ORDER BY active) AS cohort_size,
       date_diff('month', cohort, active)::INT AS months_since_first_order,
       count(*) AS customer_count,
       round((100 * customer_count / cohort_size)::DECIMAL(38, 10), 2)::DOUBLE AS retention_rate_pct
FROM (
    SELECT DISTINCT customer_id, date_trunc('month', order_purchase_timestamp) AS active,
           min(date_trunc('month', order_purchase_timestamp)) OVER (PARTITION BY customer_id) AS cohort
    FROM delivered_items
    WHERE customer_id IS NOT NULL
)
GROUP BY cohort, active
ORDER BY cohort, active
