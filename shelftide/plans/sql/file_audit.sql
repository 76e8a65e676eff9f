WITH files AS (
    SELECT path, split_part(path, '/', 1) AS folder, octet_length(content) AS size_bytes,
           path = folder || '/raw/' || split_part(path, '/', -1) AND path LIKE '%.csv'
               AND split_part(path, '/', -1)[1] NOT IN ('_', '.') AS is_snapshot,
           regexp_matches(lower(split_part(path, '/', -1)), 'conflict copy|conflicted copy|-desktop-|_conflict')
               AS is_conflict,
           regexp_full_match(hex(content), '(0[9A-D]|20)*') AS is_blank,
           NOT is_blank AND NOT ends_with(hex(content), '0A') AS is_truncated
    FROM snapshot_files
)
SELECT *,
       bool_or(is_conflict OR is_snapshot AND (is_blank OR is_truncated)) OVER (PARTITION BY folder) AS folder_refused
FROM files
