-- Connections and distinct valid addresses per /24 network.
SELECT regexp_extract(ip, '^(\d+\.\d+\.\d+)\.', 1) || '.0/24' AS subnet,
       count(*) AS connection_count, count(DISTINCT ip) AS distinct_ips
FROM archive_rows
WHERE regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
GROUP BY subnet
