SELECT year, month, revenue::DOUBLE AS monthly_revenue, previous::DOUBLE AS previous_month_revenue,
       round((100 * (revenue - previous) / nullif(previous, 0))::DECIMAL(38, 10), 2)::DOUBLE AS growth_pct
FROM (
    SELECT year, month, sum(amount) AS revenue, lag(sum(amount)) OVER (ORDER BY year, month) AS previous
    FROM delivered_items
    GROUP BY year, month
)
ORDER BY year, month
