-- Archive rows with the UTC date of their parsed wire time.
SELECT timestamp, ip, browser, event_time, date FROM ({dated_archive})
