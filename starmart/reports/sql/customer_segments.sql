SELECT CASE WHEN spend > 2000 THEN 'VIP' WHEN spend > 500 THEN 'Premium' WHEN spend > 100 THEN 'Regular' ELSE 'Casual' END
           AS customer_segment,
       count(*) AS customer_count, sum(spend)::DOUBLE AS segment_revenue,
       sum(spend)::DOUBLE / count(spend) AS avg_customer_value, avg(orders) AS avg_orders_per_customer
FROM (SELECT sum(amount) AS spend, count(DISTINCT order_id) AS orders FROM delivered_items GROUP BY customer_id)
GROUP BY customer_segment
ORDER BY segment_revenue DESC NULLS LAST, customer_segment
