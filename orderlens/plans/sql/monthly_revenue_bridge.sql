WITH pm AS (SELECT c.customer_unique_id AS person, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m, sum(coalesce(p.payment_value, 0)) AS r
  FROM order_payments p JOIN shop_orders o USING (order_id) JOIN customers c USING (customer_id)
  WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1, 2),
months AS (SELECT m, lag(m) OVER (ORDER BY m) AS pm FROM (SELECT DISTINCT m FROM pm)),
debut AS (SELECT person, min(m) AS d FROM pm GROUP BY person),
now AS (SELECT months.m, sum(a.r) AS revenue, sum(CASE WHEN debut.d = a.m THEN a.r END) AS new_r,
    sum(CASE WHEN debut.d < a.m AND b.r IS NULL THEN a.r END) AS back, sum(CASE WHEN a.r > b.r THEN a.r - b.r END) AS up, sum(CASE WHEN a.r < b.r THEN b.r - a.r END) AS down
  FROM months JOIN pm a ON a.m = months.m JOIN debut USING (person) LEFT JOIN pm b ON b.person = a.person AND b.m = months.pm GROUP BY 1),
before AS (SELECT months.m, sum(b.r) AS revenue, sum(CASE WHEN a.r IS NULL THEN b.r END) AS lost
  FROM months JOIN pm b ON b.m = months.pm LEFT JOIN pm a ON a.person = b.person AND a.m = months.m GROUP BY 1)
SELECT now.m AS purchase_month, coalesce(before.revenue, 0) AS previous_revenue, coalesce(new_r, 0) AS new_revenue, coalesce(back, 0) AS returning_revenue,
  coalesce(up, 0) AS expansion_revenue, coalesce(down, 0) AS contraction_revenue, coalesce(lost, 0) AS lost_revenue, now.revenue AS revenue
FROM now LEFT JOIN before ON now.m = before.m
