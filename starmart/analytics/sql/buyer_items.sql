-- The delivered items whose account belongs to a known person.
SELECT items.*, customer_unique_id
FROM delivered_items AS items
JOIN dim_customer USING (customer_id)
WHERE customer_unique_id IS NOT NULL
