-- Data files lying directly in a sink folder that no manifest of the folder lists.
SELECT f.folder, f.path, f.length, f.modification_time FROM ({folder_files}) f
WHERE f.folder IN (SELECT folder FROM ({folder_files}) WHERE starts_with(rest, '_spark_metadata/'))
  AND NOT contains(f.rest, '/') AND NOT regexp_matches(f.rest, '^[_.]')
  AND NOT EXISTS (SELECT 1 FROM ({committed_files}) c WHERE c.folder = f.folder AND c.path = f.path)
