-- Total non-null amount per country of the wide table, largest first.
WITH wide AS (
  SELECT o.order_id, o.customer_id, c.name AS customer_name, c.email, c.country,
         o.product, o.amount, o.order_date
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
)
SELECT country, SUM(amount) AS revenue
FROM wide GROUP BY country
ORDER BY ROUND(revenue, 6) DESC NULLS LAST, country ASC NULLS LAST
