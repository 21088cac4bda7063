SELECT
  CAST(count_if(order_approved_at < order_purchase_timestamp) AS BIGINT) AS approved_before_purchase,
  CAST(count_if(order_delivered_carrier_date < order_approved_at) AS BIGINT) AS shipped_before_approved,
  CAST(count_if(order_delivered_customer_date < order_delivered_carrier_date) AS BIGINT) AS delivered_before_shipped
FROM shop_orders
