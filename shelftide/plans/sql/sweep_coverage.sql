-- uses: payload_target_join, page_log
WITH pages AS (
    SELECT file_name, if(json_valid(body), body, NULL)::JSON AS doc, regexp_matches(body[:4000],
        '(?i)_____tmd_____/punish|x5secdata|captcha-verify|FAIL_SYS_USER_VALIDATE|RGV587_ERROR|FAIL_SYS_ILLEGAL_ACCESS')
        AS blocked
    FROM payload_files
), archived AS (
    SELECT date, platform, priority, j.page,
           if(json_type(doc, '$.mods.listItems') = 'ARRAY' AND NOT blocked AND j.page > 0
              AND (items > 0 OR coalesce(doc->>'$.mainInfo.errorMsg', '') = ''), is_last_page, NULL) AS is_short
    FROM payload_target_join j JOIN page_log USING (file_name) JOIN pages USING (file_name)
), sweeps AS (
    SELECT date, d.platform, priority, bucket, pages AS planned_pages
    FROM (SELECT DISTINCT date, platform FROM archived) d JOIN active_targets t ON t.platform = lower(d.platform)
    QUALIFY priority = min(priority) OVER (PARTITION BY t.platform, file_token)
), owed AS (
    SELECT date, platform, priority, bucket, planned_pages, count(page) AS any_pages,
           min(page) FILTER (is_short) AS last_page, least(planned_pages, last_page) AS owed_pages,
           coalesce(list(DISTINCT page) FILTER (is_short IS NOT NULL), []) AS readable
    FROM sweeps LEFT JOIN archived USING (date, platform, priority)
    GROUP BY date, platform, priority, bucket, planned_pages
)
SELECT date, platform, priority, bucket, planned_pages, owed_pages,
       len([number FOR number IN readable IF owed_pages IS NULL OR number <= owed_pages]) AS readable_pages,
       CASE WHEN any_pages = 0 THEN 'not_swept' WHEN readable_pages >= owed_pages THEN 'complete' ELSE 'cut_short' END
           AS status,
       CASE WHEN status <> 'complete' THEN status
            WHEN len([number FOR number IN readable IF number <= last_page]) = last_page THEN 'exhausted'
            ELSE 'page_limit' END AS outcome
FROM owed
