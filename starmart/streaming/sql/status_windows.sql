SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, order_status,
       count(DISTINCT update_id) AS update_count
FROM (
    SELECT update_id, order_status,
           time_bucket(INTERVAL 6 HOUR, changed_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM order_updates
    WHERE NOT is_deleted
)
GROUP BY window_start, order_status
