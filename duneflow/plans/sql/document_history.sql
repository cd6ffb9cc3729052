-- Puts that no higher version came before, each until the next such put.
WITH puts AS (SELECT index_name, doc_id, put_at, max(version) AS version FROM doc_puts GROUP BY ALL),
ranked AS (SELECT *, max(version) OVER (PARTITION BY index_name, doc_id ORDER BY put_at) AS high FROM puts)
SELECT index_name, doc_id, version, put_at AS valid_from,
       lead(put_at) OVER (PARTITION BY index_name, doc_id ORDER BY put_at) AS valid_to
FROM ranked WHERE version = high
