SELECT year, month, customer_state, count(*) AS item_count, sum(amount)::DOUBLE AS revenue
FROM delivered_items
JOIN dim_customer USING (customer_id)
GROUP BY ALL
