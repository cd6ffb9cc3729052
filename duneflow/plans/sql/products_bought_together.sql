-- Customers who bought both of two products, and each of them.
WITH bought AS (
  SELECT DISTINCT customer_id, product FROM shop_orders WHERE customer_id IS NOT NULL AND product IS NOT NULL),
buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY ALL)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS customers,
       any_value(na.n) AS buyers_a, any_value(nb.n) AS buyers_b
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product < b.product
JOIN buyers na ON na.product = a.product JOIN buyers nb ON nb.product = b.product
GROUP BY a.product, b.product
