SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month_start, CAST(sum(coalesce(price + freight_value, price, freight_value)) AS DECIMAL(38,2)) AS total_revenue
FROM order_items i LEFT JOIN shop_orders o ON i.order_id = o.order_id GROUP BY 1
