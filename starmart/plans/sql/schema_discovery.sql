WITH records AS (
    SELECT 'raw_orders' AS table_name, [*COLUMNS(*)] AS cells FROM raw_orders
    UNION ALL SELECT 'raw_order_items', [*COLUMNS(*)] FROM raw_order_items
    UNION ALL SELECT 'raw_payments', [*COLUMNS(*)] FROM raw_payments
    UNION ALL SELECT 'raw_reviews', [*COLUMNS(*)] FROM raw_reviews
    UNION ALL SELECT 'raw_customers', [*COLUMNS(*)] FROM raw_customers
    UNION ALL SELECT 'raw_sellers', [*COLUMNS(*)] FROM raw_sellers
    UNION ALL SELECT 'raw_products', [*COLUMNS(*)] FROM raw_products
    UNION ALL SELECT 'raw_category_translation', [*COLUMNS(*)] FROM raw_category_translation
    UNION ALL SELECT 'raw_geolocation', [*COLUMNS(*)] FROM raw_geolocation
), spread AS (
    SELECT table_name, generate_subscripts(cells, 1) AS ordinal_position,
           regexp_replace(nullif(unnest(cells), ''), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS cell
    FROM records
)
SELECT table_name, ordinal_position::INT AS position, column_name, CASE
    WHEN count(cell) = 0 THEN 'string'
    WHEN count(cell) = count(try_cast(cell AS BIGINT)) FILTER (regexp_full_match(cell, '[+-]?\d+')) THEN 'bigint'
    WHEN count(cell) = count(*) FILTER (
        regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(cell AS DOUBLE))
    ) THEN 'double'
    WHEN count(cell) = count(try_cast(cell AS TIMESTAMP)) FILTER (
        regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
    ) THEN 'timestamp'
    ELSE 'string' END AS data_type
FROM information_schema.columns
LEFT JOIN spread USING (table_name, ordinal_position)
WHERE starts_with(table_name, 'raw_')
GROUP BY table_name, ordinal_position, column_name
