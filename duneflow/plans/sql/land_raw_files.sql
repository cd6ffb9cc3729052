-- Lines of files lying directly in raw/customers/ or raw/orders/ whose names end in .json.
SELECT regexp_extract(file_name, '^raw/([^/]+)/([^/]+)$', 1) AS table_name,
       regexp_extract(file_name, '^raw/([^/]+)/([^/]+)$', 2) AS file_name,
       line_no, line
FROM landed_lines
WHERE regexp_full_match(file_name, 'raw/(customers|orders)/[^/]+[.]json')
