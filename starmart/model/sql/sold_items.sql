-- The fact rows, with their value as an exact decimal.
SELECT *, total_value::DECIMAL(18, 4) AS amount
FROM fact_orders
