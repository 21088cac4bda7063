WITH op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
po AS (SELECT order_id, sum(payment_value) AS t FROM order_payments GROUP BY order_id),
pp AS (SELECT op.person, count(DISTINCT op.order_id) AS n, sum(po.t) AS rev FROM po JOIN op ON po.order_id = op.order_id
       WHERE op.person IS NOT NULL GROUP BY op.person),
a AS (SELECT sum(rev) AS tot, sum(CASE WHEN n > 1 THEN rev ELSE 0 END) AS rep FROM pp)
SELECT CAST(round(tot, 2) AS DECIMAL(38,2)) AS total_revenue_all, CAST(round(rep, 2) AS DECIMAL(38,2)) AS repeat_customer_revenue,
  (CASE WHEN (CAST((tot) * 100 AS HUGEINT)) = 0 THEN NULL ELSE CAST((sign((100 * ((100 * (CAST((rep) * 100 AS HUGEINT)))))) * sign(CAST((tot) * 100 AS HUGEINT)) * ((2 * abs((100 * ((100 * (CAST((rep) * 100 AS HUGEINT)))))) + abs(CAST((tot) * 100 AS HUGEINT))) // (2 * abs(CAST((tot) * 100 AS HUGEINT))))) AS DECIMAL(38,0)) * 0.01 END) AS repeat_revenue_percent FROM a
