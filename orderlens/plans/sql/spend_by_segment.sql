WITH op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
po AS (SELECT order_id, sum(payment_value) AS t FROM order_payments GROUP BY order_id),
pp AS (SELECT op.person, count(DISTINCT op.order_id) AS n, sum(po.t) AS rev FROM po JOIN op ON po.order_id = op.order_id
       WHERE op.person IS NOT NULL GROUP BY op.person),
a AS (SELECT sum(CASE WHEN n = 1 THEN rev END) AS s1, count(CASE WHEN n = 1 THEN rev END) AS k1,
             sum(CASE WHEN n > 1 THEN rev END) AS s2, count(CASE WHEN n > 1 THEN rev END) AS k2 FROM pp)
SELECT (CASE WHEN (k1) = 0 THEN NULL ELSE CAST((sign(CAST((s1) * 100 AS HUGEINT)) * sign(k1) * ((2 * abs(CAST((s1) * 100 AS HUGEINT)) + abs(k1)) // (2 * abs(k1)))) AS DECIMAL(38,0)) * 0.01 END) AS avg_spend_onetime, (CASE WHEN (k2) = 0 THEN NULL ELSE CAST((sign(CAST((s2) * 100 AS HUGEINT)) * sign(k2) * ((2 * abs(CAST((s2) * 100 AS HUGEINT)) + abs(k2)) // (2 * abs(k2)))) AS DECIMAL(38,0)) * 0.01 END) AS avg_spend_repeat_customer FROM a
