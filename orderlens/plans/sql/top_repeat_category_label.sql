WITH op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
pc AS (SELECT person, count(DISTINCT order_id) AS n FROM op WHERE person IS NOT NULL GROUP BY person),
ol AS (SELECT op.*, pc.n AS life_n FROM op LEFT JOIN pc ON op.person = pc.person),
cl AS (SELECT t.product_category_name_english AS category, i.order_id, coalesce(price + freight_value, price, freight_value) AS lr, ol.life_n
  FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
  LEFT JOIN ol ON i.order_id = ol.order_id), rc AS (SELECT category, sum(lr) AS repeat_revenue FROM cl WHERE life_n > 1 AND category IS NOT NULL GROUP BY category HAVING sum(lr) IS NOT NULL), best AS (SELECT category, repeat_revenue FROM rc ORDER BY repeat_revenue DESC, category DESC LIMIT 1),
one AS (SELECT 1 AS k)
SELECT CASE WHEN best.category IS NULL THEN NULL ELSE
  'Top Repeat Revenue Category: ' || replace(best.category, '_', ' ') || ' ($' || format('{:,}', CAST(round(best.repeat_revenue, 0) AS HUGEINT)) || ')' END AS label
FROM one LEFT JOIN best ON true
