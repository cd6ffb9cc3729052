-- Current documents holding each string tag, per index.
WITH cur AS (
  SELECT index_name, doc_id, version, put_at, source FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY index_name, doc_id
                                 ORDER BY version DESC, put_at DESC) AS rn
    FROM doc_puts) WHERE rn = 1
),
e AS (SELECT index_name, doc_id, unnest(CAST(json_extract(source, '$.tags') AS JSON[])) AS t
      FROM cur WHERE json_type(source, '$.tags') = 'ARRAY')
SELECT index_name, json_extract_string(t, '$') AS tag, COUNT(DISTINCT doc_id) AS docs
FROM e WHERE json_type(t) = 'VARCHAR' GROUP BY 1, 2
