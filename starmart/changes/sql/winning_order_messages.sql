SELECT *
FROM (
    SELECT order_id, customer_id, order_status,
           try_cast(regexp_extract(COLUMNS('_(timestamp|date)$'),
               '^[[:space:]]*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?)[[:space:]]*$', 1) AS TIMESTAMP),
           update_id, changed_at, is_deleted
    FROM order_updates
)
WHERE is_deleted OR order_purchase_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
