WITH op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
pm AS (SELECT DISTINCT person, m FROM op WHERE person IS NOT NULL AND m IS NOT NULL),
co AS (SELECT person, min(m) AS c FROM pm GROUP BY person),
cells AS (SELECT co.c AS cohort_month,
    CAST((year(pm.m) - year(co.c)) * 12 + (month(pm.m) - month(co.c)) AS INTEGER) AS month_number,
    CAST(count(DISTINCT pm.person) AS BIGINT) AS active_customers
  FROM pm JOIN co ON pm.person = co.person GROUP BY 1, 2) SELECT * FROM cells ORDER BY cohort_month, month_number
