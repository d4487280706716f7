SELECT table_name, row_count,
       CASE table_name WHEN 'fact_orders' THEN (SELECT count(DISTINCT order_id) FROM fact_orders) ELSE row_count END
           AS key_count
FROM table_row_counts
