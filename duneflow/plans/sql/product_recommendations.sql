-- The ten products with the most buyers in common with what a customer has bought.
WITH bought AS (
  SELECT DISTINCT customer_id, product FROM shop_orders WHERE customer_id IS NOT NULL AND product IS NOT NULL),
common AS (
  SELECT a.product AS owned, b.product, count(*) AS n
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product <> b.product GROUP BY ALL),
scores AS (
  SELECT o.customer_id, c.product, CAST(sum(c.n) AS BIGINT) AS score
  FROM bought o JOIN common c ON c.owned = o.product GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product) AS INTEGER) AS rank, product, score
FROM scores ANTI JOIN bought USING (customer_id, product)
QUALIFY rank <= 10
