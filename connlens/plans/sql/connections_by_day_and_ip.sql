-- Connections per (date, stored address).
SELECT date, ip, count(*) AS connection_count FROM ({dated_archive}) GROUP BY date, ip
