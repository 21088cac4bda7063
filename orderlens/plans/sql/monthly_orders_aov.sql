WITH g AS (SELECT order_id, sum(payment_value) AS t FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id),
pm AS (SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month, g.t FROM g JOIN shop_orders o ON o.order_id = g.order_id),
a AS (SELECT purchase_month, sum(t) AS s, count(*) AS n FROM pm GROUP BY purchase_month)
SELECT purchase_month, CAST(n AS BIGINT) AS monthly_orders, CAST(round(s, 2) AS DECIMAL(38,2)) AS monthly_revenue,
  (CASE WHEN (n) = 0 THEN NULL ELSE CAST((sign(CAST((s) * 100 AS HUGEINT)) * sign(n) * ((2 * abs(CAST((s) * 100 AS HUGEINT)) + abs(n)) // (2 * abs(n)))) AS DECIMAL(38,0)) * 0.01 END) AS monthly_aov FROM a ORDER BY purchase_month NULLS LAST
