-- The sweep decision per table folder, and a skip row per file lying directly in an area.
WITH per_folder AS (
  SELECT folder, any_value(name) AS name,
         bool_or(regexp_matches(rest, '(^|/)_delta_log/')) AS has_delta,
         bool_or(regexp_matches(rest, '(^|/)_spark_metadata/')) AS has_manifest,
         count(*) FILTER (WHERE is_data) AS data_files,
         coalesce(sum(length) FILTER (WHERE is_data), 0) AS data_bytes,
         count(DISTINCT CASE WHEN NOT is_data THEN NULL WHEN ends_with(rest, '.parquet') THEN 'parquet'
                             WHEN ends_with(rest, '.json') THEN 'json' WHEN ends_with(rest, '.csv') THEN 'csv' END) AS n_formats,
         min(CASE WHEN NOT is_data THEN NULL WHEN ends_with(rest, '.parquet') THEN 'parquet'
                  WHEN ends_with(rest, '.json') THEN 'json' WHEN ends_with(rest, '.csv') THEN 'csv' END) AS one_format,
         false AS loose
  FROM ({folder_files}) GROUP BY folder
), loose AS (
  SELECT path AS folder, regexp_extract(path, '([^/]+)$', 1) AS name, false AS has_delta, false AS has_manifest,
         CASE WHEN regexp_matches(regexp_extract(path, '([^/]+)$', 1), '^[_.]') THEN 0 ELSE 1 END AS data_files,
         CASE WHEN regexp_matches(regexp_extract(path, '([^/]+)$', 1), '^[_.]') THEN 0 ELSE length END AS data_bytes,
         CASE WHEN regexp_matches(path, '\.(parquet|json|csv)$')
                   AND NOT regexp_matches(regexp_extract(path, '([^/]+)$', 1), '^[_.]') THEN 1 ELSE 0 END AS n_formats,
         regexp_extract(path, '\.(parquet|json|csv)$', 1) AS one_format, true AS loose
  FROM storage_files WHERE regexp_full_match(path, '.*?/data/[^/]+/[^/]+')
), rows AS (
  SELECT *, CASE WHEN n_formats = 0 THEN NULL WHEN n_formats = 1 THEN one_format ELSE 'mixed' END AS format
  FROM (SELECT * FROM per_folder UNION ALL SELECT * FROM loose)
), decided AS (
  SELECT *, CASE WHEN loose THEN 'not_a_folder'
                 WHEN ends_with(name, '_checkpoint') THEN 'checkpoint'
                 WHEN contains(name, '_tmp_') OR contains(name, '_old_') OR contains(name, '_new_') THEN 'staging'
                 WHEN has_delta THEN 'transactional'
                 WHEN has_manifest THEN NULL
                 WHEN data_files = 0 THEN 'empty'
                 WHEN format IN ('csv', 'mixed') THEN 'unsupported' END AS reason
  FROM rows
)
SELECT folder, format,
       CASE WHEN reason IS NOT NULL THEN 'skip' WHEN has_manifest THEN 'copy' ELSE 'compact' END AS action,
       reason, data_files, data_bytes,
       CAST(CASE format WHEN 'parquet' THEN 4 WHEN 'json' THEN 1 END AS INT) AS target_files
FROM decided
