SELECT *, NULL::BIGINT AS update_id FROM clean_orders ANTI JOIN winning_order_messages USING (order_id)
UNION ALL
SELECT * EXCLUDE (changed_at, is_deleted) FROM winning_order_messages WHERE NOT is_deleted
