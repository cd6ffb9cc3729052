-- Articles per month of a valid publication day.
WITH cur AS (
  SELECT index_name, doc_id, version, put_at, source FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY index_name, doc_id
                                 ORDER BY version DESC, put_at DESC) AS rn
    FROM doc_puts) WHERE rn = 1
),
d AS (SELECT CASE WHEN json_type(source, '$.published') = 'VARCHAR' THEN json_extract_string(source, '$.published') END AS published FROM cur WHERE index_name = 'articles'),
m AS (SELECT CAST(date_trunc('month', CAST(try_strptime(published, '%Y-%m-%d') AS DATE)) AS DATE) AS month
      FROM d WHERE regexp_full_match(published, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT month, COUNT(*) AS docs FROM m WHERE month IS NOT NULL GROUP BY month
