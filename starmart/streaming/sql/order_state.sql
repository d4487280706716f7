SELECT order_id,
       last(order_status ORDER BY changed_at, update_id) AS order_status,
       last(is_deleted ORDER BY changed_at, update_id) AS is_deleted,
       max(changed_at) AS last_changed_at, count(DISTINCT update_id) AS update_count,
       min(changed_at) FILTER (NOT feed.is_deleted AND feed.order_status = 'shipped') AS first_shipped_at,
       min(changed_at) FILTER (NOT feed.is_deleted AND feed.order_status = 'delivered') AS first_delivered_at
FROM order_updates AS feed
GROUP BY order_id
