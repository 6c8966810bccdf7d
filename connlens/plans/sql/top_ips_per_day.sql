-- The ten busiest addresses of each date, ties by address.
SELECT date, CAST(rank AS INT) AS rank, ip, connection_count FROM (
  SELECT date, ip, connection_count,
         row_number() OVER (PARTITION BY date ORDER BY connection_count DESC, ip ASC) AS rank
  FROM (SELECT date, ip, count(*) AS connection_count FROM ({dated_archive})
        WHERE date IS NOT NULL AND ip IS NOT NULL GROUP BY date, ip))
WHERE rank <= 10
