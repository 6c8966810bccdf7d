-- Leftovers of interrupted swaps and the action that restores each target.
WITH folders AS (
  SELECT folder, bool_or(rest = '_SUCCESS') AS complete FROM ({folder_files}) GROUP BY folder
), left_overs AS (
  SELECT folder AS leftover, regexp_extract(folder, '^(.*)_(tmp|old|new)_(\d{8}_\d{6})$', 1) AS target,
         regexp_extract(folder, '^(.*)_(tmp|old|new)_(\d{8}_\d{6})$', 2) AS kind,
         regexp_extract(folder, '^(.*)_(tmp|old|new)_(\d{8}_\d{6})$', 3) AS stamp, complete
  FROM folders WHERE regexp_full_match(folder, '.*_(tmp|old|new)_\d{8}_\d{6}')
)
SELECT l.leftover, l.target, l.kind, l.complete, f.folder IS NOT NULL AS target_exists,
       CASE WHEN f.folder IS NOT NULL THEN 'delete'
            WHEN l.kind = 'new' THEN CASE WHEN l.complete THEN 'move_in' ELSE 'delete' END
            WHEN l.kind = 'old' THEN CASE WHEN EXISTS (SELECT 1 FROM left_overs n WHERE n.kind = 'new' AND n.complete
                                                       AND n.target = l.target AND n.stamp = l.stamp)
                                          THEN 'delete' ELSE 'restore' END
            ELSE 'delete' END AS action
FROM left_overs l LEFT JOIN folders f ON f.folder = l.target
