-- Addresses by first date and the days after it on which they connect.
WITH pairs AS (SELECT DISTINCT date, ip FROM ({dated_archive}) WHERE date IS NOT NULL AND ip IS NOT NULL),
firsts AS (SELECT ip, min(date) AS first_date FROM pairs GROUP BY ip),
sizes AS (SELECT first_date, count(*) AS n FROM firsts GROUP BY first_date)
SELECT first_date, CAST(date - first_date AS INTEGER) AS days_later, count(*) AS ips, count(*) / any_value(n) AS share
FROM pairs JOIN firsts USING (ip) JOIN sizes USING (first_date) GROUP BY first_date, days_later
