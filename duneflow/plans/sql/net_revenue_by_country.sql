-- Orders, refunds, gross, refunded and net amounts per country.
WITH wide AS (
  SELECT o.order_id, o.customer_id, c.name AS customer_name, c.email, c.country,
         o.product, o.amount, o.order_date
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
)
SELECT country, COUNT(*) AS orders, COUNT(*) FILTER (WHERE amount < 0) AS refunds,
       SUM(amount) FILTER (WHERE amount > 0) AS gross,
       SUM(amount) FILTER (WHERE amount < 0) AS refunded,
       SUM(amount) AS net
FROM wide GROUP BY country
