WITH kept (table_name, unmatched, order_id) AS (
    SELECT 'raw_orders', 'no_items', order_id FROM clean_orders
    UNION ALL SELECT 'raw_order_items', 'no_order', order_id FROM clean_items
    UNION ALL SELECT 'raw_payments', 'no_fact_row', order_id FROM clean_payments
    UNION ALL SELECT 'raw_reviews', 'no_fact_row', order_id FROM clean_reviews
), dropped (table_name, outcome, row_count) AS (VALUES
    ('raw_orders', 'bad_purchase_time', (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM clean_orders)),
    ('raw_order_items', 'bad_price', (SELECT count(*) FROM raw_order_items) - (SELECT count(*) FROM clean_items)),
    ('raw_payments', 'bad_number', (SELECT count(*) FROM raw_payments) - (SELECT count(*) FROM clean_payments)),
    ('raw_reviews', 'bad_score', (SELECT count(*) FROM raw_reviews) - (SELECT count(*) FROM clean_reviews))
)
SELECT table_name, CASE WHEN order_id IN (SELECT order_id FROM fact_orders) THEN 'used' ELSE unmatched END AS outcome,
       count(*) AS row_count
FROM kept
GROUP BY 1, 2
UNION ALL
SELECT * FROM dropped WHERE row_count > 0
