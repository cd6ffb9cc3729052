-- Documents holding a saved query's tokens consecutively, with start counts.
WITH cur AS (
  SELECT index_name, doc_id, version, put_at, source FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY index_name, doc_id
                                 ORDER BY version DESC, put_at DESC) AS rn
    FROM doc_puts) WHERE rn = 1
),
pos AS (SELECT index_name, doc_id, unnest(regexp_extract_all(lower(coalesce(CASE WHEN json_type(source, '$.title') = 'VARCHAR' THEN json_extract_string(source, '$.title') END, '') || ' ' || coalesce(CASE WHEN json_type(source, '$.content') = 'VARCHAR' THEN json_extract_string(source, '$.content') END, '')), '[\p{L}\p{N}_]+')) AS term, generate_subscripts(regexp_extract_all(lower(coalesce(CASE WHEN json_type(source, '$.title') = 'VARCHAR' THEN json_extract_string(source, '$.title') END, '') || ' ' || coalesce(CASE WHEN json_type(source, '$.content') = 'VARCHAR' THEN json_extract_string(source, '$.content') END, '')), '[\p{L}\p{N}_]+'), 1) AS p FROM cur),
q AS (SELECT request_id, index_name, regexp_extract_all(lower(query_text), '[\p{L}\p{N}_]+') AS qt
      FROM search_requests),
qp AS (SELECT request_id, index_name, len(qt) AS m, unnest(qt) AS term, generate_subscripts(qt, 1) AS j
       FROM q WHERE len(qt) >= 2),
starts AS (SELECT qp.request_id, pos.doc_id, pos.p - qp.j AS s, any_value(qp.m) AS m, COUNT(*) AS agree
           FROM qp JOIN pos USING (index_name, term) GROUP BY 1, 2, 3)
SELECT request_id, doc_id, COUNT(*) AS occurrences FROM starts WHERE agree = m GROUP BY 1, 2
