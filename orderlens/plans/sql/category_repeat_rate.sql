WITH op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
pc AS (SELECT person, count(DISTINCT order_id) AS n FROM op WHERE person IS NOT NULL GROUP BY person),
cp AS (SELECT DISTINCT t.product_category_name_english AS category, op.person
  FROM order_items i JOIN products p ON i.product_id = p.product_id
  JOIN category_translation t ON p.product_category_name = t.product_category_name
  JOIN op ON i.order_id = op.order_id WHERE op.person IS NOT NULL),
a AS (SELECT cp.category, count(*) AS tc, count_if(pc.n > 1) AS rc FROM cp JOIN pc ON cp.person = pc.person GROUP BY cp.category)
SELECT category, CAST(tc AS BIGINT) AS total_customers, CAST(rc AS BIGINT) AS repeat_customers, (CASE WHEN (tc) = 0 THEN NULL ELSE CAST((sign((100 * ((100 * (rc))))) * sign(tc) * ((2 * abs((100 * ((100 * (rc))))) + abs(tc)) // (2 * abs(tc)))) AS DECIMAL(38,0)) * 0.01 END) AS repeat_customer_percent
FROM a ORDER BY repeat_customer_percent DESC, category
