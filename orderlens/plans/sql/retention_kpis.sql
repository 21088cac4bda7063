WITH op AS (SELECT o.order_id, o.customer_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m,
           c.customer_unique_id AS person, c.customer_state AS state
    FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id),
pc AS (SELECT person, count(DISTINCT order_id) AS n FROM op WHERE person IS NOT NULL GROUP BY person),
ol AS (SELECT op.*, pc.n AS life_n FROM op LEFT JOIN pc ON op.person = pc.person),
tot AS (SELECT sum(coalesce(price + freight_value, price, freight_value)) AS total, sum(CASE WHEN ol.life_n > 1 THEN coalesce(price + freight_value, price, freight_value) END) AS rep FROM order_items i LEFT JOIN ol ON i.order_id = ol.order_id),
ppl AS (SELECT count(DISTINCT c.customer_unique_id) AS people, (SELECT count(*) FROM pc WHERE n > 1) AS repeaters FROM customers c),
a AS (SELECT * FROM tot, ppl) SELECT CAST(repeaters AS BIGINT) AS repeat_customers, CAST(rep AS DECIMAL(38,2)) AS repeat_revenue,
  CASE WHEN (people) <> 0 AND (repeaters) IS NOT NULL THEN CAST(repeaters AS DOUBLE) / CAST(people AS DOUBLE) END AS repeat_rate, CASE WHEN (repeaters) <> 0 AND (rep) IS NOT NULL THEN CAST(rep AS DOUBLE) / CAST(repeaters AS DOUBLE) END AS avg_spend_repeat FROM a
