WITH sales_days AS (
    SELECT order_purchase_timestamp::DATE AS full_date, count(DISTINCT order_id) AS orders, sum(amount) AS sold
    FROM delivered_items
    GROUP BY ALL
), all_days AS (
    SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE AS full_date FROM sales_days
)
SELECT full_date, coalesce(orders, 0) AS order_count, coalesce(sold, 0)::DOUBLE AS revenue,
       avg(coalesce(sold, 0)) OVER (ORDER BY full_date ROWS 6 PRECEDING) AS avg_revenue_7d,
       (sum(coalesce(sold, 0)) OVER (PARTITION BY year(full_date) ORDER BY full_date))::DOUBLE AS revenue_ytd
FROM all_days
LEFT JOIN sales_days USING (full_date)
