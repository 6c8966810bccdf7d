-- Report runs per storage root and stamp, and whether all three reports completed.
WITH reports AS (
  SELECT folder, bool_or(rest = '_SUCCESS') AS ok FROM ({folder_files})
  WHERE regexp_matches(folder, '/data/reports/(connections_by_ip|connections_by_agent|connections_by_day)_batch_\d{8}_\d{6}$')
  GROUP BY folder
)
SELECT regexp_extract(folder, '^(.*?/data)/', 1) AS root,
       try_strptime(regexp_extract(folder, '_batch_(\d{8}_\d{6})$', 1), '%Y%m%d_%H%M%S') AS run_time,
       CAST(count(*) FILTER (WHERE ok) AS INT) AS written, count(*) FILTER (WHERE ok) = 3 AS complete
FROM reports GROUP BY root, regexp_extract(folder, '_batch_(\d{8}_\d{6})$', 1)
