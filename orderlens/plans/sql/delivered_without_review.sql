SELECT CAST(count(*) AS BIGINT) AS delivered_without_review FROM shop_orders o
WHERE order_status = 'delivered' AND NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = o.order_id)
