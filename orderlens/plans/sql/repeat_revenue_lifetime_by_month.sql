WITH op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
pc AS (SELECT person, count(DISTINCT order_id) AS n FROM op WHERE person IS NOT NULL GROUP BY person),
ol AS (SELECT op.*, pc.n AS life_n FROM op LEFT JOIN pc ON op.person = pc.person),
ms AS (SELECT DISTINCT m FROM op),
st AS (SELECT ol.m, sum(CASE WHEN ol.life_n > 1 THEN coalesce(price + freight_value, price, freight_value) END) AS rep FROM order_items i JOIN ol ON i.order_id = ol.order_id GROUP BY ol.m)
SELECT ms.m AS month_start, CAST(st.rep AS DECIMAL(38,2)) AS repeat_revenue FROM ms LEFT JOIN st ON ms.m IS NOT DISTINCT FROM st.m
