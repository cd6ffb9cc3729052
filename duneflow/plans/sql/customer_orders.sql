-- The wide table: orders inner-joined to customers on exactly equal ids.
WITH wide AS (
  SELECT o.order_id, o.customer_id, c.name AS customer_name, c.email, c.country,
         o.product, o.amount, o.order_date
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
)
SELECT * FROM wide
