-- Revenue per country and its share of all non-null amounts.
WITH wide AS (
  SELECT o.order_id, o.customer_id, c.name AS customer_name, c.email, c.country,
         o.product, o.amount, o.order_date
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
)
SELECT country, SUM(amount) AS revenue, SUM(amount) / (SELECT SUM(amount) FROM wide) AS share
FROM wide GROUP BY country
