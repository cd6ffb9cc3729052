-- Rows of both inputs and of their inner join.
WITH wide AS (
  SELECT o.order_id, o.customer_id, c.name AS customer_name, c.email, c.country,
         o.product, o.amount, o.order_date
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
)
SELECT 'customers' AS stage, COUNT(*) AS rows FROM shop_customers
UNION ALL SELECT 'orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'joined', COUNT(*) FROM wide
