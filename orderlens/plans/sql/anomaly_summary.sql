WITH a AS (SELECT CAST(count(*) AS BIGINT) AS total_orders, CAST(count_if(coalesce(order_delivered_carrier_date < order_approved_at, false) OR coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)) AS BIGINT) AS anomaly_order FROM shop_orders)
SELECT total_orders, anomaly_order, (CASE WHEN (total_orders) = 0 THEN NULL ELSE CAST((sign((100 * ((100 * (anomaly_order))))) * sign(total_orders) * ((2 * abs((100 * ((100 * (anomaly_order))))) + abs(total_orders)) // (2 * abs(total_orders)))) AS DECIMAL(38,0)) * 0.01 END) AS percentage_anomaly FROM a
