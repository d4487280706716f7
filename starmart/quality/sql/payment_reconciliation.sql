SELECT order_id, charged::DOUBLE AS billed, total_payment_value AS paid,
       (total_payment_value::DECIMAL(18, 4) - charged)::DOUBLE AS difference,
       CASE WHEN billed IS NULL THEN 'no_items' WHEN paid IS NULL THEN 'unpaid'
            WHEN difference < 0 THEN 'underpaid' WHEN difference > 0 THEN 'overpaid' END AS issue
FROM (
    SELECT order_id, sum((price + coalesce(freight_value, 0))::DECIMAL(18, 4)) AS charged
    FROM clean_items
    GROUP BY order_id
)
FULL JOIN payments_per_order USING (order_id)
WHERE order_id IS NOT NULL AND issue IS NOT NULL
