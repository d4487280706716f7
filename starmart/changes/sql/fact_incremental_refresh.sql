SELECT year(order_purchase_timestamp)::INT AS year, month(order_purchase_timestamp)::INT AS month,
       count(*) FILTER (is_old) AS rows_before, count(*) FILTER (NOT is_old) AS rows_after,
       coalesce(sum(amount) FILTER (is_old AND order_status = 'delivered'), 0)::DOUBLE AS revenue_before,
       coalesce(sum(amount) FILTER (NOT is_old AND order_status = 'delivered'), 0)::DOUBLE AS revenue_after,
       bool_or(order_id IN (SELECT order_id FROM winning_order_messages)) AS rewritten
FROM (
    SELECT order_id, order_status, order_purchase_timestamp, true AS is_old FROM clean_orders
    UNION ALL
    SELECT order_id, order_status, order_purchase_timestamp, false FROM orders_upsert
)
JOIN (SELECT order_id, (price + freight_value)::DECIMAL(18, 4) AS amount FROM clean_items) USING (order_id)
GROUP BY 1, 2
