WITH i AS (SELECT order_id, sum(price + freight_value) AS it, count(*) AS n FROM order_items GROUP BY order_id), p AS (SELECT order_id, sum(payment_value) AS pt, count(*) AS p FROM order_payments GROUP BY order_id),
f AS (SELECT i.it * p.p AS a, p.pt * i.n AS b FROM i JOIN p ON i.order_id = p.order_id JOIN shop_orders o ON o.order_id = i.order_id)
SELECT CAST(count_if(a IS NOT NULL AND b IS NOT NULL AND round(a, 2) <> round(b, 2)) AS BIGINT) AS mismatched_orders FROM f
