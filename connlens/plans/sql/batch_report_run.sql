-- Total, per-ip, per-agent and per-day counts of one report run.
SELECT 'total' AS report, NULL AS key_value, count(*) AS connection_count FROM archive_rows
UNION ALL
SELECT 'ip', ip, count(*) FROM archive_rows GROUP BY ip
UNION ALL
SELECT 'agent', browser, count(*) FROM archive_rows GROUP BY browser
UNION ALL
SELECT 'day', strftime(date, '%Y-%m-%d'), count(*) FROM ({dated_archive}) GROUP BY date
