WITH op AS (SELECT o.order_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m, c.customer_unique_id AS person
  FROM shop_orders o JOIN customers c USING (customer_id) WHERE o.order_purchase_timestamp IS NOT NULL),
co AS (SELECT person, min(m) AS c FROM op GROUP BY person),
size AS (SELECT c, count(*) AS people FROM co GROUP BY c),
paid AS (SELECT co.c, date_diff('month', co.c, op.m) AS k, sum(coalesce(p.payment_value, 0)) AS revenue
  FROM op JOIN co USING (person) LEFT JOIN order_payments p ON p.order_id = op.order_id GROUP BY 1, 2),
run AS (SELECT a.c, a.k, any_value(a.revenue) AS revenue, sum(b.revenue) AS total FROM paid a JOIN paid b ON a.c = b.c AND b.k <= a.k GROUP BY 1, 2)
SELECT c AS cohort_month, CAST(k AS INTEGER) AS month_number, people AS cohort_size, revenue, total AS cumulative_revenue,
  CAST(sign(total) * ((200 * CAST(abs(total) * 100 AS HUGEINT) + 100 * people) // (200 * people)) * 0.01 AS DECIMAL(38,2)) AS value_per_person
FROM run JOIN size USING (c)
