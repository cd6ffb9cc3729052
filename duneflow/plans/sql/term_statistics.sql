-- Documents holding each term and its total occurrences, per index.
WITH cur AS (
  SELECT index_name, doc_id, version, put_at, source FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY index_name, doc_id
                                 ORDER BY version DESC, put_at DESC) AS rn
    FROM doc_puts) WHERE rn = 1
),
e AS (SELECT index_name, doc_id, unnest(regexp_extract_all(lower(coalesce(CASE WHEN json_type(source, '$.title') = 'VARCHAR' THEN json_extract_string(source, '$.title') END, '') || ' ' || coalesce(CASE WHEN json_type(source, '$.content') = 'VARCHAR' THEN json_extract_string(source, '$.content') END, '')), '[\p{L}\p{N}_]+')) AS term FROM cur)
SELECT index_name, term, COUNT(DISTINCT doc_id) AS docs, COUNT(*) AS occurrences FROM e GROUP BY 1, 2
