-- Unmatched orders whose customer id matches after trimming and upper-casing.
WITH known AS (SELECT DISTINCT customer_id AS candidate_id, upper(trim(customer_id)) AS key FROM shop_customers),
dropped AS (
  SELECT o.* FROM shop_orders o
  WHERE o.customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id))
SELECT d.order_id, d.customer_id, k.candidate_id
FROM dropped d JOIN known k ON upper(trim(d.customer_id)) = k.key
