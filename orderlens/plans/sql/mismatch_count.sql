WITH i AS (SELECT order_id, sum(price + freight_value) AS it, count(*) AS n FROM order_items GROUP BY order_id), p AS (SELECT order_id, sum(payment_value) AS pt, count(*) AS p FROM order_payments GROUP BY order_id),
b AS (SELECT i.order_id, i.it, p.pt FROM i JOIN p ON i.order_id = p.order_id WHERE i.it IS NOT NULL AND p.pt IS NOT NULL) SELECT CAST(count_if(round(it, 2) <> round(pt, 2)) AS BIGINT) AS mismatched_orders FROM b
