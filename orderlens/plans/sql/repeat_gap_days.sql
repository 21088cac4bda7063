WITH t AS (SELECT c.customer_unique_id AS person, o.order_purchase_timestamp AS ts
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL),
r AS (SELECT person, ts, row_number() OVER (PARTITION BY person ORDER BY ts) AS k FROM t),
p AS (SELECT person, max(CASE WHEN k = 1 THEN ts END) AS f, max(CASE WHEN k = 2 THEN ts END) AS s
    FROM r GROUP BY person HAVING count(*) > 1)
SELECT person AS customer_unique_id, f AS first_purchase_ts, s AS second_purchase_ts,
  CAST(date_diff('day', CAST(f AS DATE), CAST(s AS DATE)) AS INTEGER) AS gap_days
FROM p ORDER BY gap_days, customer_unique_id
