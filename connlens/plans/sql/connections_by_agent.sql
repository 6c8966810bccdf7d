-- Connections per stored agent string, busiest first, ties by agent (null first).
SELECT browser, count(*) AS connection_count FROM archive_rows GROUP BY browser
ORDER BY connection_count DESC, browser ASC NULLS FIRST
