WITH op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
mc AS (SELECT person, m, count(DISTINCT order_id) AS n FROM op WHERE person IS NOT NULL GROUP BY person, m),
ol AS (SELECT op.order_id, op.m, mc.n FROM op LEFT JOIN mc ON op.person = mc.person AND op.m IS NOT DISTINCT FROM mc.m),
ms AS (SELECT DISTINCT m FROM op),
st AS (SELECT ol.m, sum(coalesce(price + freight_value, price, freight_value)) AS total, sum(CASE WHEN ol.n > 1 THEN coalesce(price + freight_value, price, freight_value) END) AS rep, sum(CASE WHEN ol.n = 1 THEN coalesce(price + freight_value, price, freight_value) END) AS single
  FROM order_items i JOIN ol ON i.order_id = ol.order_id GROUP BY ol.m),
mm AS (SELECT ms.m, st.total, st.rep, st.single FROM ms LEFT JOIN st ON ms.m IS NOT DISTINCT FROM st.m) SELECT avg(CASE WHEN rep IS NOT NULL AND total <> 0 THEN CAST(rep AS DOUBLE) / CAST(total AS DOUBLE) END) AS avg_monthly_repeat_share FROM mm
