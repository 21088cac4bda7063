SELECT customer_state, CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS total_customers FROM customers GROUP BY customer_state
