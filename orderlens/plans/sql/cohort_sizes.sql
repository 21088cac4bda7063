WITH op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
fm AS (SELECT person AS customer_unique_id, min(m) AS first_purchase_month FROM op WHERE person IS NOT NULL GROUP BY person) SELECT first_purchase_month, CAST(count(*) AS BIGINT) AS cohort_size FROM fm GROUP BY first_purchase_month ORDER BY first_purchase_month NULLS LAST
