SELECT
  CAST(count_if(order_id IS NULL) AS BIGINT) AS null_order_id,
  CAST(count_if(customer_id IS NULL) AS BIGINT) AS null_customer_id,
  CAST(count_if(order_purchase_timestamp IS NULL) AS BIGINT) AS null_purchase_ts,
  CAST(count_if(order_status IS NULL) AS BIGINT) AS null_order_status
FROM shop_orders
