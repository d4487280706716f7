-- The items with a positive price, their shipping deadline included.
SELECT * REPLACE (CASE WHEN isfinite(freight_value) THEN freight_value END AS freight_value)
FROM (
    SELECT order_id,
           try_cast(regexp_extract(order_item_id, '^[[:space:]]*([+-]?\d+)(\.\d*)?[[:space:]]*$', 1) AS INT)
               AS order_item_id,
           product_id, seller_id,
           try_cast(regexp_extract(COLUMNS('^(price|freight_value)$'),
               '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1) AS DOUBLE),
           try_cast(regexp_extract(shipping_deadline,
               '^[[:space:]]*(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?)[[:space:]]*$', 1) AS TIMESTAMP)
               AS shipping_deadline
    FROM raw_order_items
)
WHERE price > 0 AND isfinite(price)
