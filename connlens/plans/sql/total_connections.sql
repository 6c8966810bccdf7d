-- All archive rows.
SELECT count(*) AS connection_count FROM archive_rows
