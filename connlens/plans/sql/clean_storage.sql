-- Old files that no reader needs: leftovers, orphans, superseded snapshots and reports.
WITH old AS (
  SELECT * FROM ({folder_files}) WHERE modification_time <= (SELECT max(modification_time) FROM storage_files) - INTERVAL 24 HOUR
), snapshots AS (
  SELECT folder, TRY_CAST(regexp_extract(rest, '^batch_id=(\d+)/', 1) AS BIGINT) AS id
  FROM ({folder_files}) WHERE regexp_full_match(rest, 'batch_id=\d+/_SUCCESS')
), runs AS (
  SELECT root, run_time FROM ({report_runs_complete}) WHERE complete
), judged AS (
  SELECT path, length, modification_time, CASE
    WHEN folder IN (SELECT leftover FROM ({interrupted_swap_recovery}) WHERE action = 'delete') THEN 'leftover'
    WHEN path IN (SELECT path FROM ({orphan_sink_files})) THEN 'orphan'
    WHEN regexp_matches(rest, '^batch_id=\d+/.') AND (
      SELECT count(*) FROM snapshots s WHERE s.folder = old.folder AND s.id > TRY_CAST(regexp_extract(rest, '^batch_id=(\d+)/', 1) AS BIGINT)) >= 3 THEN 'snapshot'
    WHEN regexp_matches(folder, '/data/reports/(connections_by_ip|connections_by_agent|connections_by_day)_batch_\d{8}_\d{6}$') AND (
      SELECT count(*) FROM runs r WHERE r.root = regexp_extract(old.folder, '^(.*?/data)/', 1)
        AND r.run_time > try_strptime(regexp_extract(old.folder, '_batch_(\d{8}_\d{6})$', 1), '%Y%m%d_%H%M%S')) >= 3 THEN 'report'
  END AS reason FROM old
)
SELECT path, reason, length, modification_time FROM judged WHERE reason IS NOT NULL
