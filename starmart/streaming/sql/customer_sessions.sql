WITH purchases AS (
    SELECT DISTINCT customer_id, order_id, order_purchase_timestamp AS moment
    FROM clean_orders
    WHERE customer_id IS NOT NULL AND order_id IS NOT NULL
), paused AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY customer_id ORDER BY moment) + INTERVAL 30 MINUTE AS after_pause
    FROM purchases
)
SELECT customer_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS purchase_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id ORDER BY moment) AS session_no FROM paused)
GROUP BY customer_id, session_no
