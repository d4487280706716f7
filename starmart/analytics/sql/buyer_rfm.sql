SELECT customer_unique_id, recency_days, order_count, spent::DOUBLE AS spend,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT customer_unique_id, count(DISTINCT order_id) AS order_count, coalesce(sum(amount), 0) AS spent,
           (max(max(order_purchase_timestamp::DATE)) OVER () - max(order_purchase_timestamp::DATE))::INT AS recency_days
    FROM buyer_items
    GROUP BY customer_unique_id
)
