SELECT order_id, CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS total_order_value FROM order_items GROUP BY order_id
