-- Per metric folder and top-level key of committed JSON-object lines: JSON value types and lines.
WITH lines AS (
  SELECT c.folder, l.line FROM sink_lines l JOIN ({committed_files}) c ON c.path = l.path
  WHERE regexp_matches(c.folder, '/data/metrics/[^/]+$') AND json_valid(l.line) AND json_type(l.line) = 'OBJECT'
), fields AS (
  SELECT folder, line, unnest(json_keys(line)) AS field FROM lines
)
SELECT folder, field,
       list_sort(list_distinct(list(CASE json_type(line, '$."' || field || '"')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END))) AS types,
       count(*) AS lines
FROM fields GROUP BY folder, field
