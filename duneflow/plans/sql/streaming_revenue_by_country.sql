-- Orders and revenue per country of orders joined to customers.
SELECT c.country, COUNT(*) AS orders, SUM(o.amount) AS revenue
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY c.country
