-- Distinct orders with days as dates and buyers as known customers.
WITH known AS (
  SELECT DISTINCT customer_id AS id, upper(trim(customer_id, E' \t\r\n')) AS key FROM shop_customers),
cleaned AS (
  SELECT DISTINCT order_id,
    CASE WHEN customer_id IN (SELECT id FROM known) THEN customer_id
         ELSE (SELECT CASE WHEN count(*) = 1 THEN min(id) END FROM known
               WHERE key = upper(trim(o.customer_id, E' \t\r\n'))) END AS customer_id,
    product, amount,
    CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_date, '%Y-%m-%d')
         WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(order_date, '%Y/%m/%d')
         WHEN regexp_full_match(order_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}') THEN try_strptime(order_date, '%d.%m.%Y')
    END::DATE AS order_day
  FROM shop_orders o)
SELECT *, count(*) OVER (PARTITION BY order_id) > 1 AS conflict FROM cleaned
