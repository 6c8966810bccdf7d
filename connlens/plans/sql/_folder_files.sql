-- Files inside table folders: folder (first two segments after data/), path below it, data flag.
SELECT path, length, modification_time, folder, rest, regexp_extract(folder, '([^/]+)$', 1) AS name,
       NOT regexp_matches(rest, '(^|/)[_.]') AS is_data
FROM (SELECT *, regexp_extract(path, '^(.*?/data/[^/]+/[^/]+)/(.+)$', 1) AS folder,
             regexp_extract(path, '^(.*?/data/[^/]+/[^/]+)/(.+)$', 2) AS rest FROM storage_files)
WHERE folder <> ''
