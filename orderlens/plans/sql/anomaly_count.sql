SELECT CAST(count_if(coalesce(order_delivered_carrier_date < order_approved_at, false) OR coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)) AS BIGINT) AS count FROM shop_orders
