-- Top-level fields per index: documents, null documents, JSON types.
WITH cur AS (
  SELECT index_name, doc_id, version, put_at, source FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY index_name, doc_id
                                 ORDER BY version DESC, put_at DESC) AS rn
    FROM doc_puts) WHERE rn = 1
),
k AS (SELECT index_name, doc_id, source, unnest(json_keys(source)) AS field FROM cur),
t AS (SELECT index_name, field, CASE json_type(json_extract(source, '$."' || field || '"'))
        WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind FROM k)
SELECT index_name, field, COUNT(*) AS docs, COUNT(*) FILTER (WHERE kind = 'null') AS null_docs,
       list_sort(list_distinct(list(kind) FILTER (WHERE kind <> 'null'))) AS types
FROM t GROUP BY 1, 2
