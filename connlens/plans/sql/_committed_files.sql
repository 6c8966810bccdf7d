-- Data files that a manifest line of their sink folder adds.
SELECT DISTINCT f.folder, json_extract_string(l.line, '$.path') AS path
FROM sink_lines l JOIN ({folder_files}) f ON f.path = l.path
WHERE regexp_full_match(f.rest, '_spark_metadata/[^/]+') AND json_valid(l.line)
  AND json_type(l.line) = 'OBJECT' AND json_extract_string(l.line, '$.action') = 'add'
  AND json_extract_string(l.line, '$.path') IS NOT NULL
