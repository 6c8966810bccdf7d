-- Distinct addresses of the seven days up to each date that has one.
WITH pairs AS (SELECT DISTINCT date, ip FROM ({dated_archive}) WHERE date IS NOT NULL AND ip IS NOT NULL)
SELECT d.date, count(DISTINCT p.ip) AS active_ips
FROM (SELECT DISTINCT date FROM pairs) d JOIN pairs p ON p.date BETWEEN d.date - 6 AND d.date GROUP BY d.date
