-- Per table folder: files, bytes, empty files, small data files, last write.
SELECT folder, count(*) AS files, sum(length) AS bytes, count(*) FILTER (WHERE length = 0) AS empty_files,
       count(*) FILTER (WHERE is_data AND length < 1048576) AS small_files, max(modification_time) AS last_modified
FROM ({folder_files}) GROUP BY folder
