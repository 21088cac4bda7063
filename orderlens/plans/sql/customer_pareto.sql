WITH op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
po AS (SELECT order_id, sum(payment_value) AS t FROM order_payments GROUP BY order_id),
pp AS (SELECT op.person, count(DISTINCT op.order_id) AS n, sum(po.t) AS rev FROM po JOIN op ON po.order_id = op.order_id
       WHERE op.person IS NOT NULL GROUP BY op.person),
run AS (SELECT rev, sum(rev) OVER (ORDER BY rev DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
   sum(rev) OVER () AS total FROM pp WHERE rev IS NOT NULL),
a AS (SELECT (SELECT count(*) FROM pp) AS t, (SELECT count(*) FROM run WHERE running <= 0.8 * total) AS q)
SELECT CAST(t AS BIGINT) AS total_customers, CAST(CASE WHEN q > 0 THEN q END AS BIGINT) AS customers_contributing_80pct,
  (CASE WHEN (t) = 0 THEN NULL ELSE CAST((sign((100 * ((100 * (CASE WHEN q > 0 THEN q END))))) * sign(t) * ((2 * abs((100 * ((100 * (CASE WHEN q > 0 THEN q END))))) + abs(t)) // (2 * abs(t)))) AS DECIMAL(38,0)) * 0.01 END) AS percent_customers_of_80pct_revenue FROM a
