-- Product documents and price statistics per in_stock value.
WITH cur AS (
  SELECT index_name, doc_id, version, put_at, source FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY index_name, doc_id
                                 ORDER BY version DESC, put_at DESC) AS rn
    FROM doc_puts) WHERE rn = 1
),
p AS (SELECT CASE WHEN json_type(source, '$.in_stock') = 'BOOLEAN' THEN json_extract_string(source, '$.in_stock') = 'true' END AS in_stock, CASE WHEN json_type(source, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(source, '$.price') AS DOUBLE)
            WHEN json_type(source, '$.price') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(source, '$.price')), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim(json_extract_string(source, '$.price')) AS DOUBLE) END AS price FROM cur WHERE index_name = 'products')
SELECT in_stock, COUNT(*) AS docs, COUNT(price) AS priced, MIN(price) AS price_min,
       MAX(price) AS price_max, AVG(price) AS price_avg, SUM(price) AS price_sum
FROM p GROUP BY in_stock
