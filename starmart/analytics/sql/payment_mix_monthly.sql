SELECT year, month, payment_type, payment_count, paid::DOUBLE AS amount,
       paid / nullif(sum(paid) OVER (PARTITION BY year, month), 0) AS amount_share, avg_installments
FROM (
    SELECT year(purchased_at)::INT AS year, month(purchased_at)::INT AS month, payment_type,
           count(*) AS payment_count, coalesce(sum(payment_value::DECIMAL(18, 4)), 0) AS paid,
           avg(payment_installments) AS avg_installments
    FROM clean_payments
    JOIN (
        SELECT order_id, min(order_purchase_timestamp) AS purchased_at
        FROM clean_orders
        WHERE order_status = 'delivered'
        GROUP BY order_id
    ) USING (order_id)
    GROUP BY ALL
)
