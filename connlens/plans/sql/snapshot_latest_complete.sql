-- Newest complete snapshot per snapshot table, its data files, and unfinished newer ones.
WITH snaps AS (
  SELECT folder, TRY_CAST(regexp_extract(rest, '^batch_id=(\d+)/(.+)$', 1) AS BIGINT) AS id,
         bool_or(regexp_extract(rest, '^batch_id=(\d+)/(.+)$', 2) = '_SUCCESS') AS complete,
         count(*) FILTER (WHERE NOT regexp_matches(regexp_extract(rest, '^batch_id=(\d+)/(.+)$', 2), '(^|/)[_.]')) AS files,
         coalesce(sum(length) FILTER (WHERE NOT regexp_matches(regexp_extract(rest, '^batch_id=(\d+)/(.+)$', 2), '(^|/)[_.]')), 0) AS bytes
  FROM ({folder_files}) WHERE regexp_full_match(rest, 'batch_id=\d+/.+') GROUP BY folder, id
), latest AS (
  SELECT folder, max(id) FILTER (WHERE complete) AS latest_batch_id FROM snaps GROUP BY folder
)
SELECT l.folder, l.latest_batch_id,
       max(s.files) FILTER (WHERE s.id = l.latest_batch_id) AS files,
       max(s.bytes) FILTER (WHERE s.id = l.latest_batch_id) AS bytes,
       count(*) FILTER (WHERE NOT s.complete AND s.id > coalesce(l.latest_batch_id, -1)) AS pending
FROM latest l JOIN snaps s USING (folder) GROUP BY l.folder, l.latest_batch_id
