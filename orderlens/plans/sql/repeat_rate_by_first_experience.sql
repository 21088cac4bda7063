WITH op AS (SELECT o.*, c.customer_unique_id AS person,
    row_number() OVER (PARTITION BY c.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS place,
    count(*) OVER (PARTITION BY c.customer_unique_id) AS n
  FROM shop_orders o JOIN customers c USING (customer_id) WHERE o.order_purchase_timestamp IS NOT NULL),
f AS (SELECT n, CASE WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN 'unknown'
    WHEN CAST(order_delivered_customer_date AS DATE) <= CAST(order_estimated_delivery_date AS DATE) THEN 'on_time' ELSE 'late' END AS delivery,
    (SELECT min(review_score) FROM order_reviews r WHERE r.order_id = op.order_id AND review_score IN (1, 2, 3, 4, 5)) AS review_score
  FROM op WHERE place = 1),
g AS (SELECT delivery, review_score, count(*) AS customers, count_if(n > 1) AS repeat_customers FROM f GROUP BY 1, 2)
SELECT delivery, review_score, customers, CAST(repeat_customers AS BIGINT) AS repeat_customers,
  CAST(((20000 * repeat_customers + customers) // (2 * customers)) * 0.01 AS DECIMAL(38,2)) AS repeat_percent FROM g
