-- The three biggest-spending customer ids per non-null country.
WITH wide AS (
  SELECT o.order_id, o.customer_id, c.name AS customer_name, c.email, c.country,
         o.product, o.amount, o.order_date
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
),
spent AS (
  SELECT country, customer_id, SUM(amount) AS total_spent
  FROM wide WHERE country IS NOT NULL GROUP BY country, customer_id
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY country
                               ORDER BY ROUND(total_spent, 6) DESC NULLS LAST, customer_id ASC) AS rank
  FROM spent
)
SELECT country, CAST(rank AS INTEGER) AS rank, customer_id, total_spent FROM ranked WHERE rank <= 3
