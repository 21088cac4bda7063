WITH op AS (SELECT o.order_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m, c.customer_unique_id AS person, c.customer_state AS state
  FROM shop_orders o JOIN customers c USING (customer_id)),
f AS (SELECT *, count(*) OVER (PARTITION BY person, m) AS month_n, count(*) OVER (PARTITION BY person) AS life_n FROM op),
l AS (SELECT f.*, coalesce(price + freight_value, price, freight_value) AS lr, t.product_category_name_english AS category
  FROM order_items i JOIN f USING (order_id) LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name),
share AS (SELECT state, m, CAST(sum(CASE WHEN month_n > 1 THEN lr END) AS DOUBLE) / nullif(CAST(sum(lr) AS DOUBLE), 0) AS s FROM l GROUP BY 1, 2),
means AS (SELECT state, avg(s) AS s FROM share GROUP BY 1),
top AS (SELECT state, category, sum(lr) AS r FROM l WHERE life_n > 1 AND category IS NOT NULL GROUP BY 1, 2 HAVING sum(lr) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY state ORDER BY r DESC, category DESC) = 1)
SELECT s.state AS customer_state, means.s AS avg_monthly_repeat_share,
  'Top Repeat Revenue Category: ' || replace(category, '_', ' ') || ' ($' || format('{:,}', CAST(round(r, 0) AS HUGEINT)) || ')' AS label
FROM (SELECT DISTINCT customer_state AS state FROM customers) s
LEFT JOIN means ON means.state IS NOT DISTINCT FROM s.state LEFT JOIN top ON top.state IS NOT DISTINCT FROM s.state
