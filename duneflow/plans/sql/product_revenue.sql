-- Orders, revenue and average non-null amount per product.
SELECT product, COUNT(*) AS orders, SUM(amount) AS revenue, AVG(amount) AS avg_amount
FROM shop_orders GROUP BY product
ORDER BY ROUND(revenue, 6) DESC NULLS LAST, product ASC NULLS LAST
