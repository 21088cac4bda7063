SELECT *, (coalesce(order_delivered_carrier_date < order_approved_at, false) OR coalesce(order_delivered_customer_date < order_delivered_carrier_date, false)) AS lifecycle_anomaly_flag FROM shop_orders
