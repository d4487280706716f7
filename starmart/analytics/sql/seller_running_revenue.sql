SELECT seller_id, order_id, purchased_at, sold::DOUBLE AS order_revenue,
       (sum(sold) OVER (PARTITION BY seller_id ORDER BY purchased_at))::DOUBLE AS running_revenue,
       count(*) OVER (
           PARTITION BY seller_id ORDER BY epoch_us(purchased_at)
           RANGE BETWEEN (720 * 3600000000 - 1) PRECEDING AND CURRENT ROW
       ) AS orders_30d
FROM (
    SELECT seller_id, order_id, min(order_purchase_timestamp) AS purchased_at, coalesce(sum(amount), 0) AS sold
    FROM delivered_items
    WHERE seller_id IS NOT NULL
    GROUP BY ALL
)
