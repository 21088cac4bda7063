WITH op AS (SELECT o.order_id, c.customer_unique_id AS person, c.customer_state AS state FROM shop_orders o JOIN customers c USING (customer_id)),
n AS (SELECT person, count(*) AS n FROM op GROUP BY person),
ns AS (SELECT c.customer_state AS state, c.customer_unique_id AS person, count(o.order_id) AS n
  FROM customers c LEFT JOIN shop_orders o USING (customer_id) GROUP BY 1, 2),
st AS (SELECT state, CAST(((20000 * count_if(n > 1) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(38,2)) AS pct FROM ns GROUP BY state),
oc AS (SELECT DISTINCT i.order_id, t.product_category_name_english AS category
  FROM order_items i JOIN products USING (product_id) JOIN category_translation t USING (product_category_name) WHERE t.product_category_name_english IS NOT NULL),
buyers AS (SELECT DISTINCT oc.category, op.person FROM oc JOIN op USING (order_id)),
ct AS (SELECT category, CAST(((20000 * count_if(n > 1) + count(*)) // (2 * count(*))) * 0.01 AS DECIMAL(38,2)) AS pct FROM buyers JOIN n USING (person) GROUP BY category),
best AS (SELECT order_id, category, pct FROM oc JOIN ct USING (category) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY pct DESC, category) = 1)
SELECT op.person AS customer_unique_id, op.state AS customer_state, st.pct AS state_repeat_percent, best.category, best.pct AS category_repeat_percent
FROM op JOIN n ON n.person = op.person AND n.n = 1 LEFT JOIN st ON st.state IS NOT DISTINCT FROM op.state LEFT JOIN best ON best.order_id = op.order_id
