SELECT CAST(round(sum(payment_value), 2) AS DECIMAL(38,2)) AS total_revenue FROM order_payments
