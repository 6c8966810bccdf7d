-- Exact distinct stored addresses and connections per date.
SELECT date, count(DISTINCT ip) AS distinct_ips, count(*) AS connection_count FROM ({dated_archive}) GROUP BY date
