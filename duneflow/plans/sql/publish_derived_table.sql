-- Order count and total spend per (customer name, country), as published.
WITH wide AS (
  SELECT o.order_id, o.customer_id, c.name AS customer_name, c.email, c.country,
         o.product, o.amount, o.order_date
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
)
SELECT customer_name, country, COUNT(*) AS orders, SUM(amount) AS total_spent
FROM wide GROUP BY customer_name, country
