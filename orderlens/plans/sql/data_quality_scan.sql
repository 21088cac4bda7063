SELECT * FROM (VALUES
 ('null_order_id', (SELECT CAST(count_if(order_id IS NULL) AS BIGINT) FROM shop_orders)),
 ('null_customer_id', (SELECT CAST(count_if(customer_id IS NULL) AS BIGINT) FROM shop_orders)),
 ('null_purchase_ts', (SELECT CAST(count_if(order_purchase_timestamp IS NULL) AS BIGINT) FROM shop_orders)),
 ('null_order_status', (SELECT CAST(count_if(order_status IS NULL) AS BIGINT) FROM shop_orders)),
 ('approved_before_purchase', (SELECT CAST(count_if(order_approved_at < order_purchase_timestamp) AS BIGINT) FROM shop_orders)),
 ('shipped_before_approved', (SELECT CAST(count_if(order_delivered_carrier_date < order_approved_at) AS BIGINT) FROM shop_orders)),
 ('delivered_before_shipped', (SELECT CAST(count_if(order_delivered_customer_date < order_delivered_carrier_date) AS BIGINT) FROM shop_orders)),
 ('lifecycle_anomaly', (SELECT CAST(count_if(coalesce(order_delivered_carrier_date < order_approved_at, false) OR coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)) AS BIGINT) FROM shop_orders)),
 ('negative_price', (SELECT CAST(count_if(price < 0) AS BIGINT) FROM order_items)),
 ('negative_freight', (SELECT CAST(count_if(freight_value < 0) AS BIGINT) FROM order_items)),
 ('zero_price', (SELECT CAST(count_if(price = 0) AS BIGINT) FROM order_items)),
 ('order_without_payment', (SELECT CAST(count(*) AS BIGINT) FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_payments p WHERE p.order_id = o.order_id))),
 ('invalid_review_score', (SELECT CAST(count_if(review_score < 1 OR review_score > 5) AS BIGINT) FROM order_reviews)),
 ('review_before_delivery', (SELECT CAST(count_if(r.review_creation_date < o.order_delivered_customer_date) AS BIGINT) FROM order_reviews r JOIN shop_orders o ON r.order_id = o.order_id)),
 ('review_before_carrier', (SELECT CAST(count_if(r.review_creation_date < o.order_delivered_carrier_date) AS BIGINT) FROM order_reviews r JOIN shop_orders o ON r.order_id = o.order_id)),
 ('delivered_without_review', (SELECT CAST(count(*) AS BIGINT) FROM shop_orders o WHERE order_status = 'delivered' AND NOT EXISTS (SELECT 1 FROM order_reviews r WHERE r.order_id = o.order_id)))
) t(check_name, violations)
