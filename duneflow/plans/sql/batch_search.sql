-- BM25 top hits of every saved request, with the true hit count.
WITH cur AS (
  SELECT index_name, doc_id, version, put_at, source FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY index_name, doc_id
                                 ORDER BY version DESC, put_at DESC) AS rn
    FROM doc_puts) WHERE rn = 1
),
docs AS (SELECT index_name, doc_id, source, regexp_extract_all(lower(coalesce(CASE WHEN json_type(source, '$.title') = 'VARCHAR' THEN json_extract_string(source, '$.title') END, '') || ' ' || coalesce(CASE WHEN json_type(source, '$.content') = 'VARCHAR' THEN json_extract_string(source, '$.content') END, '')), '[\p{L}\p{N}_]+') AS toks FROM cur),
st AS (SELECT index_name, COUNT(*) AS n, AVG(len(toks)) AS avgdl FROM docs GROUP BY 1),
post AS (SELECT index_name, doc_id, term, COUNT(*) AS tf, any_value(dl) AS dl
         FROM (SELECT index_name, doc_id, len(toks) AS dl, unnest(toks) AS term FROM docs) GROUP BY 1, 2, 3),
dfs AS (SELECT index_name, term, COUNT(*) AS df FROM post GROUP BY 1, 2),
q AS (SELECT DISTINCT request_id, index_name, coalesce(size, 10) AS size,
             unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}_]+')) AS term
      FROM search_requests),
hits AS (SELECT q.request_id, p.doc_id, any_value(q.size) AS size, SUM(ln(1 + (st.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * 2.2
                  / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / st.avgdl))) AS score
         FROM q JOIN post p USING (index_name, term) JOIN dfs d USING (index_name, term)
         JOIN st USING (index_name) GROUP BY 1, 2),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY request_id ORDER BY round(score, 10) DESC, doc_id) AS rank,
                  COUNT(*) OVER (PARTITION BY request_id) AS total_hits FROM hits)
SELECT request_id, CAST(rank AS INTEGER) AS rank, doc_id, score, total_hits FROM ranked WHERE rank <= size
