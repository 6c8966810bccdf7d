-- Archive rows stored more than once, with their number of copies.
SELECT timestamp, ip, browser, event_time, count(*) AS copies FROM archive_rows
GROUP BY timestamp, ip, browser, event_time HAVING count(*) >= 2
