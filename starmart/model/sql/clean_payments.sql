SELECT order_id, payment_type,
       try_cast(payment_installments AS INT) AS payment_installments,
       nullif(try_cast(payment_value AS DOUBLE), 'infinity'::DOUBLE) AS payment_value
FROM raw_payments AS raw
WHERE regexp_full_match(raw.payment_installments, '[0-9]+') AND regexp_full_match(raw.payment_value, '[0-9.]+')
