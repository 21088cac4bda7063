SELECT 'order_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM order_items
UNION ALL SELECT 'order_payments', CAST(count(*) AS BIGINT) FROM order_payments
