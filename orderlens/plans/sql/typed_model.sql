SELECT * FROM (VALUES
 ('customers', (SELECT CAST(count(*) AS BIGINT) FROM customers)),
 ('shop_orders', (SELECT CAST(count(*) AS BIGINT) FROM shop_orders)),
 ('order_items', (SELECT CAST(count(*) AS BIGINT) FROM order_items)),
 ('order_payments', (SELECT CAST(count(*) AS BIGINT) FROM order_payments)),
 ('order_reviews', (SELECT CAST(count(*) AS BIGINT) FROM order_reviews)),
 ('products', (SELECT CAST(count(*) AS BIGINT) FROM products)),
 ('category_translation', (SELECT CAST(count(*) AS BIGINT) FROM category_translation))) t(table_name, row_count)
