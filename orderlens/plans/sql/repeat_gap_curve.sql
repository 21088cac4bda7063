WITH t AS (SELECT c.customer_unique_id AS person, o.order_purchase_timestamp AS ts
    FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL),
r AS (SELECT person, ts, row_number() OVER (PARTITION BY person ORDER BY ts) AS k FROM t),
p AS (SELECT person, max(CASE WHEN k = 1 THEN ts END) AS f, max(CASE WHEN k = 2 THEN ts END) AS s
    FROM r GROUP BY person HAVING count(*) > 1),
g AS (SELECT CAST(date_diff('day', CAST(f AS DATE), CAST(s AS DATE)) AS INTEGER) AS gap_days,
    CAST(count(*) AS BIGINT) AS people FROM p GROUP BY 1),
c AS (SELECT gap_days, people, CAST(sum(people) OVER (ORDER BY gap_days) AS BIGINT) AS cumulative_people,
    CAST(sum(people) OVER () AS BIGINT) AS total FROM g)
SELECT gap_days, people, cumulative_people,
  CAST((2 * 10000 * cumulative_people + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS cumulative_share_percent
FROM c ORDER BY gap_days
