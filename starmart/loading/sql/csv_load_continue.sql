SELECT fields[1] AS order_id, fields[2]::INT AS order_item_id, fields[3] AS customer_id, fields[4] AS product_id,
       fields[5] AS seller_id, fields[6]::INT AS date_id, fields[7] AS order_status,
       trim(fields[8])::TIMESTAMP AS order_purchase_timestamp,
       trim(fields[9])::TIMESTAMP AS order_delivered_customer_date,
       trim(fields[10])::TIMESTAMP AS order_estimated_delivery_date,
       fields[11]::DOUBLE AS price, fields[12]::DOUBLE AS freight_value, fields[13]::DOUBLE AS total_value,
       fields[14] AS payment_type, fields[15]::DOUBLE AS total_payment_value, fields[16]::INT AS total_installments,
       fields[17]::DOUBLE AS review_score, fields[18]::INT AS delivery_days,
       fields[19]::INT AS year, fields[20]::INT AS month
FROM judged_lines
WHERE table_name = 'fact_orders' AND reason IS NULL
