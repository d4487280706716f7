WITH winners AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
), changed AS (
    SELECT * FROM winners EXCEPT SELECT * FROM dim_customer
)
SELECT *, 'unchanged' AS change FROM dim_customer ANTI JOIN changed USING (customer_id)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN dim_customer USING (customer_id)
UNION ALL
SELECT *, 'inserted' FROM changed ANTI JOIN dim_customer USING (customer_id)
