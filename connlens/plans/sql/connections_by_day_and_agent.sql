-- Connections per (date, stored agent).
SELECT date, browser, count(*) AS connection_count FROM ({dated_archive}) GROUP BY date, browser
