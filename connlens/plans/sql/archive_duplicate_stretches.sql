-- Runs of consecutive lines that repeat earlier rows of the same writer, and its last start before them.
WITH placed AS (
  SELECT *, regexp_extract(path, '^(.*)/[^/]*$', 1) AS root FROM archive_lines
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY root, timestamp, ip, browser, event_time ORDER BY modification_time, path, line_no) AS copy FROM placed
), runs AS (
  SELECT *, line_no - row_number() OVER (PARTITION BY path ORDER BY line_no) AS run FROM numbered WHERE copy > 1
), stretches AS (
  SELECT root, path, min(line_no) AS first_line, count(*) AS duplicate_rows, arg_min(modification_time, line_no) AS at FROM runs GROUP BY root, path, run
)
SELECT path, first_line, duplicate_rows, s.start_id, s.started
FROM stretches t LEFT JOIN LATERAL (
  SELECT start_id, started FROM writer_starts w WHERE w.root = t.root AND w.started <= t.at ORDER BY started DESC, start_id DESC LIMIT 1
) s ON true
