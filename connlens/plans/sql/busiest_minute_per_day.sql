-- Each date's busiest minute, the earliest on ties.
SELECT date, minute_start, connection_count FROM (
  SELECT date, minute_start, connection_count,
         row_number() OVER (PARTITION BY date ORDER BY connection_count DESC, minute_start ASC) AS r
  FROM (SELECT date, date_trunc('minute', parsed_time) AS minute_start, count(*) AS connection_count
        FROM ({dated_archive}) WHERE parsed_time IS NOT NULL GROUP BY ALL))
WHERE r = 1
