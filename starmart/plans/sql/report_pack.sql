SELECT 'revenue_by_state' AS report_name, count(*) AS row_count,
       sum(total_revenue::DECIMAL(18, 4))::DOUBLE AS control_total
FROM revenue_by_state
UNION ALL
SELECT 'top_category_per_state', count(*), sum(category_revenue::DECIMAL(18, 4))::DOUBLE FROM top_category_per_state
UNION ALL
SELECT 'monthly_growth', count(*), sum(monthly_revenue::DECIMAL(18, 4))::DOUBLE FROM monthly_growth
UNION ALL
SELECT 'customer_segments', count(*), sum(segment_revenue::DECIMAL(18, 4))::DOUBLE FROM customer_segments
UNION ALL
SELECT 'seller_scorecard', count(*), sum(total_revenue::DECIMAL(18, 4))::DOUBLE FROM seller_scorecard
UNION ALL
SELECT 'cohort_retention', count(*), sum(customer_count)::DOUBLE FROM cohort_retention
