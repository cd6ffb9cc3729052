-- Customer ids held by two or more rows, with their distinct versions.
SELECT customer_id, COUNT(*) AS copies,
       COUNT(DISTINCT (customer_id, name, email, country)) AS versions
FROM shop_customers GROUP BY customer_id HAVING COUNT(*) > 1
