SELECT home.customer_state, coalesce(sum(amount), 0)::DOUBLE AS total_revenue, count(DISTINCT order_id) AS order_count,
       coalesce(sum(amount) FILTER (home.customer_state IS DISTINCT FROM latest.customer_state), 0)::DOUBLE
           AS moved_revenue
FROM delivered_items AS items
JOIN dim_customer_history AS home ON home.customer_id = items.customer_id
JOIN dim_customer_history AS latest ON latest.customer_id = items.customer_id AND latest.is_current
WHERE coalesce(home.valid_from <= order_purchase_timestamp, true)
  AND coalesce(home.valid_to > order_purchase_timestamp, true)
GROUP BY home.customer_state
