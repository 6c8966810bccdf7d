-- (date, ip), date and overall counts, the overall row present even for no rows.
SELECT 'date_ip' AS level, date, ip, count(*) AS connection_count FROM ({dated_archive}) GROUP BY date, ip
UNION ALL
SELECT 'date' AS level, date, NULL AS ip, count(*) AS connection_count FROM ({dated_archive}) GROUP BY date
UNION ALL
SELECT 'all' AS level, NULL AS date, NULL AS ip, count(*) AS connection_count FROM archive_rows
