-- Buyers by the month of their first order and the months until they ordered again.
WITH active AS (
  SELECT DISTINCT customer_id, date_trunc('month', try_strptime(order_date, '%Y-%m-%d'))::DATE AS month
  FROM shop_orders
  WHERE customer_id IS NOT NULL AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS first_month FROM active GROUP BY ALL),
sizes AS (SELECT first_month, count(*) AS everyone FROM firsts GROUP BY ALL)
SELECT first_month, date_diff('month', first_month, month)::INT AS months_later,
       count(*) AS buyers, count(*) / any_value(everyone) AS share
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (first_month)
GROUP BY first_month, months_later
