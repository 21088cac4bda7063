WITH sp AS (SELECT c.customer_state AS state, c.customer_unique_id AS person, count(o.order_id) AS n
  FROM customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id GROUP BY 1, 2),
st AS (SELECT state, count(*) AS total, count_if(n > 1) AS rep FROM sp GROUP BY state) SELECT state AS customer_state, CAST(CASE WHEN rep > 0 THEN rep END AS BIGINT) AS repeat_customers FROM st
