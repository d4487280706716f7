SELECT order_id,
       sum(payment_value::DECIMAL(18, 4))::DOUBLE AS total_payment_value,
       first(payment_type ORDER BY payment_value DESC NULLS LAST, payment_type DESC NULLS LAST) AS payment_type,
       try_cast(sum(payment_installments) AS INT) AS total_installments
FROM clean_payments
GROUP BY order_id
