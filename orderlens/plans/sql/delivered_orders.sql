SELECT CAST(count_if(order_status = 'delivered') AS BIGINT) AS delivered_orders FROM shop_orders
