WITH op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
po AS (SELECT order_id, sum(payment_value) AS t FROM order_payments GROUP BY order_id),
pp AS (SELECT op.person, count(DISTINCT op.order_id) AS n, sum(po.t) AS rev FROM po JOIN op ON po.order_id = op.order_id
       WHERE op.person IS NOT NULL GROUP BY op.person),
a AS (SELECT count(*) AS t, count_if(n > 1) AS r, sum(CASE WHEN n > 1 THEN rev END) AS s, count(CASE WHEN n > 1 THEN rev END) AS k FROM pp)
SELECT CAST(t AS BIGINT) AS total_customers, CAST(r AS BIGINT) AS repeat_customers,
  (CASE WHEN (t) = 0 THEN NULL ELSE CAST((sign((100 * ((100 * (r))))) * sign(t) * ((2 * abs((100 * ((100 * (r))))) + abs(t)) // (2 * abs(t)))) AS DECIMAL(38,0)) * 0.01 END) AS current_repeat_percent,
  (CASE WHEN (k) = 0 THEN NULL ELSE CAST((sign(CAST((s) * 100 AS HUGEINT)) * sign(k) * ((2 * abs(CAST((s) * 100 AS HUGEINT)) + abs(k)) // (2 * abs(k)))) AS DECIMAL(38,0)) * 0.01 END) AS avg_repeat_revenue,
  CAST(round(t * 0.05, 2) AS DECIMAL(38,2)) AS target_repeat_customers,
  CASE WHEN k = 0 THEN NULL ELSE CAST((sign(((5 * t - 100 * r) * CAST((s) * 100 AS HUGEINT))) * sign((100 * k)) * ((2 * abs(((5 * t - 100 * r) * CAST((s) * 100 AS HUGEINT))) + abs((100 * k))) // (2 * abs((100 * k))))) AS DECIMAL(38,0)) * 0.01 END AS additional_repeat_revenue_if_5pct
FROM a
