-- Orders, distinct buyers and revenue per country over the published tables.
SELECT c.country, COUNT(*) AS orders, COUNT(DISTINCT o.customer_id) AS buyers,
       SUM(o.amount) AS revenue
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.country
