WITH sp AS (SELECT c.customer_state AS state, c.customer_unique_id AS person, count(o.order_id) AS n
  FROM customers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id GROUP BY 1, 2),
st AS (SELECT state, count(*) AS total, count_if(n > 1) AS rep FROM sp GROUP BY state), op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
pc AS (SELECT person, count(DISTINCT order_id) AS n FROM op WHERE person IS NOT NULL GROUP BY person),
ol AS (SELECT op.*, pc.n AS life_n FROM op LEFT JOIN pc ON op.person = pc.person),
rv AS (SELECT ol.state, sum(coalesce(price + freight_value, price, freight_value)) AS tr, sum(CASE WHEN ol.life_n > 1 THEN coalesce(price + freight_value, price, freight_value) END) AS rr
  FROM order_items i JOIN ol ON i.order_id = ol.order_id WHERE ol.person IS NOT NULL GROUP BY ol.state)
SELECT st.state AS customer_state, CAST(st.total AS BIGINT) AS total_customers, CAST(CASE WHEN st.rep > 0 THEN st.rep END AS BIGINT) AS repeat_customers,
  CAST(rv.tr AS DECIMAL(38,2)) AS total_revenue, CAST(rv.rr AS DECIMAL(38,2)) AS repeat_revenue
FROM st LEFT JOIN rv ON st.state IS NOT DISTINCT FROM rv.state
