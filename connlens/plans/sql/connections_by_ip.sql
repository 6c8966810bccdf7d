-- Connections per stored address, busiest first, ties by address (null first).
SELECT ip, count(*) AS connection_count FROM archive_rows GROUP BY ip
ORDER BY connection_count DESC, ip ASC NULLS FIRST
