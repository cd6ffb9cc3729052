-- Order ids held by two or more rows, with their distinct versions.
SELECT order_id, COUNT(*) AS copies,
       COUNT(DISTINCT (order_id, customer_id, product, amount, order_date)) AS versions
FROM shop_orders GROUP BY order_id HAVING COUNT(*) > 1
