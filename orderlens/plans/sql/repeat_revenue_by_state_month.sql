WITH op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
mc AS (SELECT person, m, count(DISTINCT order_id) AS n FROM op WHERE person IS NOT NULL GROUP BY person, m),
ol AS (SELECT op.order_id, op.m, op.state, mc.n FROM op JOIN mc ON op.person = mc.person AND op.m IS NOT DISTINCT FROM mc.m),
st AS (SELECT ol.state, ol.m, sum(coalesce(price + freight_value, price, freight_value)) AS total, sum(CASE WHEN ol.n > 1 THEN coalesce(price + freight_value, price, freight_value) END) AS rep FROM order_items i JOIN ol ON i.order_id = ol.order_id GROUP BY 1, 2)
SELECT state AS customer_state, m AS month_start, CAST(total AS DECIMAL(38,2)) AS total_revenue, CAST(rep AS DECIMAL(38,2)) AS repeat_revenue,
  CASE WHEN rep IS NOT NULL AND total <> 0 THEN CAST(rep AS DOUBLE) / CAST(total AS DOUBLE) END AS repeat_revenue_share FROM st
