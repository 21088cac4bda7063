SELECT 'customers' AS table_name, 'primary_key' AS rule, 'customer_id' AS column_name, CAST(count_if(customer_id IS NULL) + count(customer_id) - count(DISTINCT customer_id) AS BIGINT) AS violations FROM customers
UNION ALL
SELECT 'shop_orders' AS table_name, 'primary_key' AS rule, 'order_id' AS column_name, CAST(count_if(order_id IS NULL) + count(order_id) - count(DISTINCT order_id) AS BIGINT) AS violations FROM shop_orders
UNION ALL
SELECT 'order_reviews' AS table_name, 'primary_key' AS rule, 'review_id' AS column_name, CAST(count_if(review_id IS NULL) + count(review_id) - count(DISTINCT review_id) AS BIGINT) AS violations FROM order_reviews
UNION ALL
SELECT 'products' AS table_name, 'primary_key' AS rule, 'product_id' AS column_name, CAST(count_if(product_id IS NULL) + count(product_id) - count(DISTINCT product_id) AS BIGINT) AS violations FROM products
UNION ALL
SELECT 'category_translation' AS table_name, 'primary_key' AS rule, 'product_category_name' AS column_name, CAST(count_if(product_category_name IS NULL) + count(product_category_name) - count(DISTINCT product_category_name) AS BIGINT) AS violations FROM category_translation
UNION ALL
SELECT 'shop_orders', 'foreign_key', 'customer_id', CAST(count(*) AS BIGINT) FROM shop_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'order_items', 'foreign_key', 'order_id', CAST(count(*) AS BIGINT) FROM order_items x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'order_payments', 'foreign_key', 'order_id', CAST(count(*) AS BIGINT) FROM order_payments x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'order_reviews', 'foreign_key', 'order_id', CAST(count(*) AS BIGINT) FROM order_reviews x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders y WHERE y.order_id = x.order_id)
UNION ALL
SELECT 'customers', 'not_null', 'customer_unique_id', CAST(count_if(customer_unique_id IS NULL) AS BIGINT) FROM customers
