WITH g AS (SELECT order_id, sum(payment_value) AS t FROM order_payments GROUP BY order_id),
a AS (SELECT sum(t) AS s, count_if(order_id IS NOT NULL) AS k_orders, count(t) AS k FROM g)
SELECT CAST(round(s, 2) AS DECIMAL(38,2)) AS total_revenue, CAST(k_orders AS BIGINT) AS total_paid_order,
  (CASE WHEN (k) = 0 THEN NULL ELSE CAST((sign(CAST((s) * 100 AS HUGEINT)) * sign(k) * ((2 * abs(CAST((s) * 100 AS HUGEINT)) + abs(k)) // (2 * abs(k)))) AS DECIMAL(38,0)) * 0.01 END) AS avg_order_value FROM a
