-- Per day on which archive files were written: what each report count gains, and its sum so far.
WITH archive_rows AS (
  SELECT l.*, r.run_date FROM archive_lines l
  JOIN (SELECT path, CAST(max(modification_time) AT TIME ZONE 'UTC' AS DATE) AS run_date FROM archive_lines GROUP BY path) r USING (path)
), dated AS (
  SELECT * FROM ({dated_archive})
), keyed AS (
  SELECT run_date, 'total' AS report, NULL AS key_value FROM dated
  UNION ALL SELECT run_date, 'ip', ip FROM dated
  UNION ALL SELECT run_date, 'agent', browser FROM dated
  UNION ALL SELECT run_date, 'day', CAST(date AS VARCHAR) FROM dated
), gained AS (
  SELECT run_date, report, key_value, count(*) AS new_connections FROM keyed GROUP BY ALL
)
SELECT run_date, report, key_value, new_connections,
       CAST(sum(new_connections) OVER (PARTITION BY report, key_value ORDER BY run_date) AS BIGINT) AS connection_count
FROM gained
