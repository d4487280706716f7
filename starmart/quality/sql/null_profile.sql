SELECT count(*) AS total, count(COLUMNS('^(customer|product|seller|date)_id$')) AS "with_\0"
FROM fact_orders
