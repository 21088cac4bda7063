SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM shop_orders GROUP BY 1
