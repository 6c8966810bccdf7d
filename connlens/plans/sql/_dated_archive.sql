-- Archive rows with the wire time parsed under the event-time rule (UTC) and its date.
SELECT *, CAST(parsed_time AS DATE) AS date FROM (SELECT *, CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?') THEN try_strptime(substr(timestamp, 1, 10) || ' ' || substr(timestamp, 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(coalesce(cast(rpad(nullif(regexp_extract(timestamp, '\.(\d{1,6})', 1), ''), 6, '0') AS BIGINT), 0)) - CASE WHEN regexp_matches(timestamp, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(timestamp, -6, 1) = '+' THEN 1 ELSE -1 END) * to_minutes(cast(substr(timestamp, -5, 2) AS INT) * 60 + cast(substr(timestamp, -2, 2) AS INT)) ELSE INTERVAL 0 MINUTE END END AS parsed_time FROM archive_rows)
