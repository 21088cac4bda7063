SELECT CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS expected_revenue FROM order_items
WHERE order_id = (SELECT min(order_id) FROM order_items)
