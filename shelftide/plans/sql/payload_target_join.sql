-- uses: page_names, active_targets
SELECT file_name,
       CASE WHEN date IS NULL THEN 'bad_name' WHEN priority IS NULL THEN 'no_target' ELSE 'matched' END AS status,
       date, n.platform, page, priority, category, subcategory, bucket
FROM page_names n LEFT JOIN active_targets t ON t.platform = lower(n.platform) AND t.file_token = n.file_token
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY priority) = 1
