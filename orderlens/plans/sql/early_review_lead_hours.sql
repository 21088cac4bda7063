WITH e AS (
  SELECT epoch_us(o.order_delivered_customer_date) - epoch_us(r.review_creation_date) AS us
  FROM order_reviews r JOIN shop_orders o ON r.order_id = o.order_id
  WHERE r.review_creation_date < o.order_delivered_customer_date),
s AS (SELECT CAST(sum(us) AS HUGEINT) AS su, CAST(count(*) AS HUGEINT) AS n FROM e)
SELECT CASE WHEN n = 0 THEN NULL ELSE CAST((sign((su * 100)) * sign((n * 3600000000)) * ((2 * abs((su * 100)) + abs((n * 3600000000))) // (2 * abs((n * 3600000000))))) AS DECIMAL(38,0)) * 0.01 END AS avg_hours_difference FROM s
