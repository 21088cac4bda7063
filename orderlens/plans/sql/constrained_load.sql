WITH c AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL),
o AS (SELECT DISTINCT order_id FROM shop_orders WHERE order_id IS NOT NULL AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM c))),
n AS (SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS r, (SELECT count(*) FROM c) AS k
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(DISTINCT product_id) FROM products)
  UNION ALL SELECT 'category_translation', (SELECT count(*) FROM category_translation), (SELECT count(DISTINCT product_category_name) FROM category_translation)
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM o)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM order_items WHERE order_id IS NULL OR order_id IN (SELECT order_id FROM o))
  UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM order_payments WHERE order_id IS NULL OR order_id IN (SELECT order_id FROM o))
  UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM order_reviews), (SELECT count(DISTINCT review_id) FROM order_reviews WHERE order_id IS NULL OR order_id IN (SELECT order_id FROM o)))
SELECT table_name, r AS rows_read, k AS rows_kept, r - k AS rows_rejected FROM n
