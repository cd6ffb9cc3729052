-- Orders per spelling of the order date, with the valid days among them.
WITH f AS (
  SELECT CASE WHEN order_date IS NULL THEN 'null' WHEN order_date = '' THEN 'empty'
              WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'yyyy-MM-dd'
              WHEN regexp_full_match(order_date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN 'yyyy/MM/dd'
              WHEN regexp_full_match(order_date, '[0-9]{2}[.][0-9]{2}[.][0-9]{4}') THEN 'dd.MM.yyyy'
              ELSE 'other' END AS form,
         CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(order_date, '%Y-%m-%d') END AS day
  FROM shop_orders)
SELECT form, COUNT(*) AS orders, COUNT(day) AS valid_days FROM f GROUP BY form
