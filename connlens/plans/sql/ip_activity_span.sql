-- First and last parsed time, active days and connections per address.
SELECT ip, min(parsed_time) AS first_seen, max(parsed_time) AS last_seen,
       CAST(count(DISTINCT date) AS INT) AS active_days, count(*) AS connection_count
FROM ({dated_archive}) WHERE ip IS NOT NULL GROUP BY ip
