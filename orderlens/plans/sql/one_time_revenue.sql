WITH op AS (SELECT o.order_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m, c.customer_unique_id AS person
  FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
n AS (SELECT person, m, count(*) AS n FROM op WHERE person IS NOT NULL GROUP BY person, m),
l AS (SELECT op.m, n.n, coalesce(price + freight_value, price, freight_value) AS lr
  FROM order_items i FULL JOIN op ON i.order_id = op.order_id LEFT JOIN n ON n.person = op.person AND n.m IS NOT DISTINCT FROM op.m)
SELECT m AS month_start, CAST(sum(lr) - coalesce(sum(CASE WHEN n > 1 THEN lr END), 0) AS DECIMAL(38,2)) AS one_time_revenue FROM l GROUP BY m
