SELECT *
FROM fact_orders
WHERE date_id BETWEEN 20231101 AND 20240229
