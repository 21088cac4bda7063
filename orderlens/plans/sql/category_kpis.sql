WITH op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
pc AS (SELECT person, count(DISTINCT order_id) AS n FROM op WHERE person IS NOT NULL GROUP BY person),
ol AS (SELECT op.*, pc.n AS life_n FROM op LEFT JOIN pc ON op.person = pc.person),
cl AS (SELECT t.product_category_name_english AS category, i.order_id, coalesce(price + freight_value, price, freight_value) AS lr, ol.life_n
  FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
  LEFT JOIN ol ON i.order_id = ol.order_id) SELECT category, CAST(sum(lr) AS DECIMAL(38,2)) AS total_revenue,
  CAST(sum(CASE WHEN life_n > 1 THEN lr END) AS DECIMAL(38,2)) AS repeat_revenue, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM cl GROUP BY category
