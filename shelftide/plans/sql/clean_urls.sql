-- uses: payload_items, page_names
SELECT file_name, pos,
       CASE WHEN link LIKE '//%' THEN 'https:' || link
            WHEN link LIKE '/%' THEN 'https://www.' || lower(platform) || '.example' || link
            ELSE link END AS url
FROM (SELECT *, @CLEAN(item_url) AS link FROM payload_items) JOIN page_names USING (file_name)
WHERE date IS NOT NULL
