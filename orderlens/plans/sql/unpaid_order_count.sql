SELECT CAST(count(*) AS BIGINT) AS order_without_payment FROM (SELECT * FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id))
