SELECT i.order_id, i.product_id, i.price, i.freight_value, coalesce(i.price + i.freight_value, i.price, i.freight_value) AS line_revenue,
  o.order_status, o.order_purchase_timestamp, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month_start,
  c.customer_unique_id, c.customer_state, p.product_category_name, t.product_category_name_english
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
