SELECT order_status, count(*) AS "count"
FROM fact_orders
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS LAST
