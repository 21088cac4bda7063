SELECT CAST(count_if(r.review_creation_date < o.order_delivered_customer_date) AS BIGINT) AS review_before_delivery
FROM order_reviews r JOIN shop_orders o ON r.order_id = o.order_id
