WITH op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
po AS (SELECT order_id, sum(payment_value) AS t FROM order_payments GROUP BY order_id),
per AS (SELECT op.person, count(DISTINCT op.order_id) AS n, sum(po.t) AS rev FROM op LEFT JOIN po ON po.order_id = op.order_id
        WHERE op.person IS NOT NULL GROUP BY op.person),
everyone AS (SELECT DISTINCT customer_unique_id FROM customers)
SELECT e.customer_unique_id, CAST(per.n AS BIGINT) AS total_orders, CAST(per.rev AS DECIMAL(38,2)) AS total_revenue
FROM everyone e LEFT JOIN per ON per.person = e.customer_unique_id
