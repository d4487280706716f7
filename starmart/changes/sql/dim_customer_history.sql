WITH states AS (
    SELECT *, NULL::TIMESTAMP AS valid_from FROM dim_customer WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, changed_at
    FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
), versions AS (
    SELECT * EXCLUDE (content)
    FROM (SELECT *, [customer_unique_id, customer_zip_code_prefix, customer_city, customer_state] AS content FROM states)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT * EXCLUDE (valid_from), (row_number() OVER account)::INT AS version, valid_from,
       lead(valid_from) OVER account AS valid_to, valid_to IS NULL AS is_current
FROM versions
WINDOW account AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
