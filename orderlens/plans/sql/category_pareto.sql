WITH cr AS (SELECT t.product_category_name_english AS category, sum(i.price + i.freight_value) AS total_revenue
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  JOIN category_translation t ON p.product_category_name = t.product_category_name
  GROUP BY t.product_category_name_english),
rk AS (SELECT category, total_revenue,
   sum(total_revenue) OVER (ORDER BY total_revenue DESC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
   sum(total_revenue) OVER () AS grand,
   rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank FROM cr),
a AS (SELECT count(*) AS t, count_if(total_revenue IS NOT NULL AND cumulative_revenue <= 0.8 * grand) AS q FROM rk)
SELECT CAST(t AS BIGINT) AS total_categories, CAST(q AS BIGINT) AS categories_for_80pct_revenue,
  (CASE WHEN (t) = 0 THEN NULL ELSE CAST((sign((100 * ((100 * (q))))) * sign(t) * ((2 * abs((100 * ((100 * (q))))) + abs(t)) // (2 * abs(t)))) AS DECIMAL(38,0)) * 0.01 END) AS percent_categories_80pct FROM a
