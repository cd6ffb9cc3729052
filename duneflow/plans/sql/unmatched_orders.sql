-- Orders whose customer id is null or names no customer.
SELECT o.order_id, o.customer_id, o.product, o.amount, o.order_date,
       CASE WHEN o.customer_id IS NULL THEN 'null_customer_id' ELSE 'unknown_customer_id' END AS reason
FROM shop_orders o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
