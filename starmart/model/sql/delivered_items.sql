SELECT *
FROM sold_items
WHERE order_status = 'delivered'
