SELECT year, month, order_status, count(*) AS row_count, sum(total_value::DECIMAL(18, 4))::DOUBLE AS total_value
FROM csv_load_continue
GROUP BY year, month, order_status
