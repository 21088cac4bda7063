SELECT *, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start FROM shop_orders
