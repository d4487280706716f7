-- The columns of the five tables in order, with the text that a value of each type must look like.
SELECT table_name, width, place, split_part(entry, ' ', 1) AS column_name, split_part(entry, ' ', 2) AS kind,
       '[[:space:]]*' || CASE kind
           WHEN 'int' THEN '[+-]?\d+'
           WHEN 'double' THEN '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
           WHEN 'date' THEN '\d{4}-\d\d-\d\d'
           WHEN 'timestamp' THEN '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
       END || '[[:space:]]*' AS spelling
FROM (
    SELECT table_name, len(entries) AS width, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (VALUES
        ('dim_customer', ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city',
                          'customer_state']),
        ('dim_product', ['product_id', 'product_category_pt', 'product_category_en', 'product_weight_g double',
                         'product_length_cm double', 'product_height_cm double', 'product_width_cm double',
                         'product_photos_qty int']),
        ('dim_seller', ['seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state']),
        ('dim_date', ['date_id int', 'full_date date', 'year int', 'month int', 'day int', 'quarter int',
                      'weekday int', 'week_of_year int']),
        ('fact_orders', ['order_id', 'order_item_id int', 'customer_id', 'product_id', 'seller_id', 'date_id int',
                         'order_status', 'order_purchase_timestamp timestamp',
                         'order_delivered_customer_date timestamp', 'order_estimated_delivery_date timestamp',
                         'price double', 'freight_value double', 'total_value double', 'payment_type',
                         'total_payment_value double', 'total_installments int', 'review_score double',
                         'delivery_days int', 'year int', 'month int'])
    ) AS declared (table_name, entries)
)
