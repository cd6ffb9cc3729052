-- Orders, distinct buyers and revenue per valid order day.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS order_day FROM shop_orders)
SELECT order_day, COUNT(*) AS orders, COUNT(DISTINCT customer_id) AS buyers, SUM(amount) AS revenue
FROM o WHERE order_day IS NOT NULL GROUP BY order_day
