WITH g AS (SELECT order_id, sum(payment_value) AS t FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id),
pm AS (SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month, g.t FROM g JOIN shop_orders o ON o.order_id = g.order_id),
a AS (SELECT purchase_month, sum(t) AS r FROM pm GROUP BY purchase_month),
w AS (SELECT purchase_month, r,
   sum(r) OVER (ORDER BY purchase_month NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rs,
   count(r) OVER (ORDER BY purchase_month NULLS LAST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rc,
   lag(r) OVER (ORDER BY purchase_month NULLS LAST) AS prev FROM a)
SELECT purchase_month, (CASE WHEN (rc) = 0 THEN NULL ELSE CAST((sign(CAST((rs) * 100 AS HUGEINT)) * sign(rc) * ((2 * abs(CAST((rs) * 100 AS HUGEINT)) + abs(rc)) // (2 * abs(rc)))) AS DECIMAL(38,0)) * 0.01 END) AS monthly_rolling_revenue,
  CAST(round(r, 2) AS DECIMAL(38,2)) AS monthly_revenue,
  (CASE WHEN (CAST((prev) * 100 AS HUGEINT)) = 0 THEN NULL ELSE CAST((sign((100 * ((100 * (CAST((r - prev) * 100 AS HUGEINT)))))) * sign(CAST((prev) * 100 AS HUGEINT)) * ((2 * abs((100 * ((100 * (CAST((r - prev) * 100 AS HUGEINT)))))) + abs(CAST((prev) * 100 AS HUGEINT))) // (2 * abs(CAST((prev) * 100 AS HUGEINT))))) AS DECIMAL(38,0)) * 0.01 END) AS mom_growth_percent
FROM w ORDER BY purchase_month NULLS LAST
