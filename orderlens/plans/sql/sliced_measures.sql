WITH o AS (SELECT order_id, customer_id, order_status, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m FROM shop_orders),
rec AS (SELECT customer_id, customer_unique_id AS person, customer_state AS state FROM customers),
placed AS (SELECT o.order_id, o.m, rec.person, rec.state FROM o JOIN rec ON o.customer_id = rec.customer_id),
attrs AS (SELECT o.order_id, o.m, rec.person, rec.state FROM o LEFT JOIN rec ON o.customer_id = rec.customer_id),
cls AS (SELECT person, m, count(*) AS n FROM placed GROUP BY person, m),
flags AS (SELECT placed.order_id, cls.n FROM placed JOIN cls ON placed.person = cls.person AND placed.m IS NOT DISTINCT FROM cls.m),
lines AS (SELECT i.order_id, coalesce(i.price + i.freight_value, i.price, i.freight_value) AS lr, a.m, a.state
          FROM order_items i LEFT JOIN attrs a ON i.order_id = a.order_id),
ls AS (SELECT l.state, l.m, sum(lr) AS total, sum(CASE WHEN f.n > 1 THEN lr END) AS rep, sum(CASE WHEN f.n = 1 THEN lr END) AS single
       FROM lines l LEFT JOIN flags f ON l.order_id = f.order_id GROUP BY 1, 2),
pp AS (SELECT customer_state AS state, count(DISTINCT customer_unique_id) AS people FROM customers GROUP BY 1),
pc AS (SELECT state, m, person, count(*) AS n FROM attrs GROUP BY 1, 2, 3),
os AS (SELECT state, m, sum(n) AS total_orders, count_if(n > 1 AND person IS NOT NULL) AS repeaters FROM pc GROUP BY 1, 2),
base AS (SELECT DISTINCT state, m FROM (SELECT state, m FROM lines UNION ALL SELECT state, m FROM attrs)),
t AS (SELECT b.state, b.m, pp.people, CASE WHEN os.repeaters > 0 THEN os.repeaters END AS rp, os.total_orders, ls.total, ls.rep, ls.single
      FROM base b LEFT JOIN pp ON b.state IS NOT DISTINCT FROM pp.state
      LEFT JOIN os ON b.state IS NOT DISTINCT FROM os.state AND b.m IS NOT DISTINCT FROM os.m
      LEFT JOIN ls ON b.state IS NOT DISTINCT FROM ls.state AND b.m IS NOT DISTINCT FROM ls.m),
u AS (SELECT *, people - coalesce(rp, 0) AS otp,
        CASE WHEN total IS NOT NULL OR rep IS NOT NULL THEN coalesce(total, 0) - coalesce(rep, 0) END AS otr FROM t)
SELECT state AS customer_state, m AS month_start,
  CAST(people AS BIGINT) AS total_customers, CAST(rp AS BIGINT) AS repeat_customers, CAST(otp AS BIGINT) AS one_time_customers,
  CASE WHEN rp IS NOT NULL THEN CASE WHEN (people) <> 0 AND (rp) IS NOT NULL THEN CAST(rp AS DOUBLE) / CAST(people AS DOUBLE) END END AS repeat_rate,
  CAST(total_orders AS BIGINT) AS total_orders,
  CAST(total AS DECIMAL(38,2)) AS total_item_revenue, CAST(rep AS DECIMAL(38,2)) AS repeat_revenue,
  CAST(otr AS DECIMAL(38,2)) AS one_time_revenue,
  CASE WHEN rep IS NOT NULL THEN CASE WHEN (total) <> 0 AND (rep) IS NOT NULL THEN CAST(rep AS DOUBLE) / CAST(total AS DOUBLE) END END AS repeat_revenue_ratio,
  CAST(single AS DECIMAL(38,2)) AS new_customer_revenue,
  CASE WHEN (rp) <> 0 AND (rep) IS NOT NULL THEN CAST(rep AS DOUBLE) / CAST(rp AS DOUBLE) END AS avg_spend_repeat,
  CASE WHEN otr IS NOT NULL THEN CASE WHEN (otp) <> 0 AND (otr) IS NOT NULL THEN CAST(otr AS DOUBLE) / CAST(otp AS DOUBLE) END END AS avg_spend_one_time
FROM u
