-- Orders, first and last valid day and active days per buyer.
WITH o AS (SELECT customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) END AS day FROM shop_orders WHERE customer_id IS NOT NULL)
SELECT customer_id, COUNT(*) AS orders, MIN(day) AS first_day, MAX(day) AS last_day,
       COUNT(DISTINCT day) AS active_days
FROM o GROUP BY customer_id
