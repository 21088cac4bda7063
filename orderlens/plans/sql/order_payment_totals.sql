SELECT order_id, CAST(sum(payment_value) AS DECIMAL(38,2)) AS total_payment_value FROM order_payments GROUP BY order_id
