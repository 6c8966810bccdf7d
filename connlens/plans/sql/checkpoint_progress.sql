-- Last planned and committed batch per checkpoint, and whether a restart re-runs one.
SELECT folder, last_planned, last_committed,
       coalesce(last_planned > last_committed, last_committed IS NULL AND last_planned IS NOT NULL) AS rerun,
       state_files, state_bytes
FROM (SELECT folder,
             max(TRY_CAST(regexp_extract(rest, '^offsets/(\d+)$', 1) AS BIGINT)) FILTER (WHERE regexp_full_match(rest, 'offsets/\d+')) AS last_planned,
             max(TRY_CAST(regexp_extract(rest, '^commits/(\d+)$', 1) AS BIGINT)) FILTER (WHERE regexp_full_match(rest, 'commits/\d+')) AS last_committed,
             count(*) FILTER (WHERE starts_with(rest, 'state/')) AS state_files,
             coalesce(sum(length) FILTER (WHERE starts_with(rest, 'state/')), 0) AS state_bytes
      FROM ({folder_files}) WHERE ends_with(name, '_checkpoint') GROUP BY folder)
