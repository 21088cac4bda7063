WITH op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
pc AS (SELECT person, count(DISTINCT order_id) AS n FROM op WHERE person IS NOT NULL GROUP BY person),
a AS (SELECT count(*) AS t, count_if(n > 1) AS r FROM pc)
SELECT CAST(t AS BIGINT) AS total_customers, CAST(r AS BIGINT) AS repeat_customers, (CASE WHEN (t) = 0 THEN NULL ELSE CAST((sign((100 * ((100 * (r))))) * sign(t) * ((2 * abs((100 * ((100 * (r))))) + abs(t)) // (2 * abs(t)))) AS DECIMAL(38,0)) * 0.01 END) AS repeat_rate_percent FROM a
