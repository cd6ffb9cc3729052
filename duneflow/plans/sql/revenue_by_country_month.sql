-- Orders and revenue per (country, month), per country and in total.
WITH wide AS (
  SELECT o.order_id, o.customer_id, c.name AS customer_name, c.email, c.country,
         o.product, o.amount, o.order_date
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
),
m AS (SELECT *, CAST(date_trunc('month', CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END) AS DATE) AS month FROM wide)
SELECT CASE GROUPING(country, month) WHEN 0 THEN 'month' WHEN 1 THEN 'country' ELSE 'total' END AS level,
       country, month, COUNT(*) AS orders, SUM(amount) AS revenue
FROM m GROUP BY ROLLUP (country, month)
