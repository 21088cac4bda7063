WITH cr AS (SELECT t.product_category_name_english AS category, sum(i.price + i.freight_value) AS total_revenue
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  JOIN category_translation t ON p.product_category_name = t.product_category_name
  GROUP BY t.product_category_name_english),
rk AS (SELECT category, total_revenue,
   sum(total_revenue) OVER (ORDER BY total_revenue DESC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
   sum(total_revenue) OVER () AS grand,
   rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank FROM cr)
SELECT category, CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue,
  (CASE WHEN (CAST((grand) * 100 AS HUGEINT)) = 0 THEN NULL ELSE CAST((sign((100 * ((100 * (CAST((total_revenue) * 100 AS HUGEINT)))))) * sign(CAST((grand) * 100 AS HUGEINT)) * ((2 * abs((100 * ((100 * (CAST((total_revenue) * 100 AS HUGEINT)))))) + abs(CAST((grand) * 100 AS HUGEINT))) // (2 * abs(CAST((grand) * 100 AS HUGEINT))))) AS DECIMAL(38,0)) * 0.01 END) AS revenue_share,
  CAST(cumulative_revenue AS DECIMAL(38,2)) AS cumulative_revenue,
  coalesce(total_revenue IS NOT NULL AND cumulative_revenue <= 0.8 * grand, false) AS within_80pct,
  CAST(revenue_rank AS INTEGER) AS revenue_rank FROM rk ORDER BY revenue_rank, category
