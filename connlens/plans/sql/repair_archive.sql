-- Archive lines without repeated stretches of two or more, agents unquoted, times parsed.
WITH placed AS (
  SELECT *, regexp_extract(path, '^(.*)/[^/]*$', 1) AS root FROM archive_lines
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY root, timestamp, ip, browser, event_time ORDER BY modification_time, path, line_no) > 1 AS again FROM placed
), runs AS (
  SELECT *, line_no - row_number() OVER (PARTITION BY path, again ORDER BY line_no) AS run FROM numbered
), archive_rows AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY path, again, run) AS length FROM runs) WHERE NOT again OR length < 2
)
SELECT path, line_no, timestamp, ip,
  nullif(CASE WHEN length(browser) >= 2 AND starts_with(browser, '"') AND ends_with(browser, '"') THEN replace(substr(browser, 2, length(browser) - 2), '""', '"') ELSE browser END, '') AS browser,
  parsed_time AS event_time, date
FROM ({dated_archive})
