-- Connections per UTC date of the parsed wire time, null date first.
SELECT date, count(*) AS connection_count FROM ({dated_archive}) GROUP BY date ORDER BY date ASC NULLS FIRST
