-- Open tickets per customer country.
WITH cur AS (
  SELECT index_name, doc_id, version, put_at, source FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY index_name, doc_id
                                 ORDER BY version DESC, put_at DESC) AS rn
    FROM doc_puts) WHERE rn = 1
),
t AS (SELECT CASE WHEN json_type(source, '$.customer_id') = 'VARCHAR' THEN json_extract_string(source, '$.customer_id') END AS customer_id, CASE WHEN json_type(source, '$.priority') = 'VARCHAR' THEN json_extract_string(source, '$.priority') END AS priority
      FROM cur WHERE index_name = 'tickets' AND CASE WHEN json_type(source, '$.status') = 'VARCHAR' THEN json_extract_string(source, '$.status') END = 'open')
SELECT c.country, COUNT(*) AS tickets, COUNT(*) FILTER (WHERE t.priority = 'urgent') AS urgent
FROM t JOIN shop_customers c ON t.customer_id = c.customer_id GROUP BY c.country
