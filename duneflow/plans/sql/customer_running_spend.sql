-- Each wide row with its customer's running total, ties sharing one total.
WITH wide AS (
  SELECT o.order_id, o.customer_id, c.name AS customer_name, c.email, c.country,
         o.product, o.amount, o.order_date
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
)
SELECT customer_id, order_id, order_date, amount,
       SUM(amount) OVER (PARTITION BY customer_id
                         ORDER BY order_date ASC NULLS LAST, order_id ASC
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM wide
