-- Rows, nulls, empty strings and distinct values per column of both tables.
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS nulls, COUNT(*) FILTER (WHERE customer_id = '') AS empties, COUNT(DISTINCT customer_id) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'name' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE name IS NULL) AS nulls, COUNT(*) FILTER (WHERE name = '') AS empties, COUNT(DISTINCT name) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'email' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE email IS NULL) AS nulls, COUNT(*) FILTER (WHERE email = '') AS empties, COUNT(DISTINCT email) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'country' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE country IS NULL) AS nulls, COUNT(*) FILTER (WHERE country = '') AS empties, COUNT(DISTINCT country) AS distinct_values FROM shop_customers
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE order_id IS NULL) AS nulls, COUNT(*) FILTER (WHERE order_id = '') AS empties, COUNT(DISTINCT order_id) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS nulls, COUNT(*) FILTER (WHERE customer_id = '') AS empties, COUNT(DISTINCT customer_id) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'product' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE product IS NULL) AS nulls, COUNT(*) FILTER (WHERE product = '') AS empties, COUNT(DISTINCT product) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'amount' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE amount IS NULL) AS nulls, 0 AS empties, COUNT(DISTINCT amount) AS distinct_values FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE order_date IS NULL) AS nulls, COUNT(*) FILTER (WHERE order_date = '') AS empties, COUNT(DISTINCT order_date) AS distinct_values FROM shop_orders
