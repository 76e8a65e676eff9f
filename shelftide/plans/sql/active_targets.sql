WITH enabled AS (
    SELECT priority, coalesce(COLUMNS(['platform', 'category', 'subcategory', 'slug', 'query', 'pages']), '')
    FROM targets
    WHERE @FLAG(enabled)
)
SELECT priority, lower(@STRIP(platform)) AS platform, @CLEAN(category) AS category,
       @CLEAN(subcategory) AS subcategory, slug, query, slug || '|' || query AS bucket,
       if(@HAS_TEXT(pages), try_cast(regexp_extract(@STRIP(pages), '^[+-]?\d+$') AS INT), 1) AS pages,
       array_to_string([coalesce(nullif(regexp_replace(part, '[^\w\x{0E01}-\x{0E59}-]+', '_', 'g')[:40], ''), 'x')
                        FOR part IN [@CLEAN(slug), @CLEAN(query)]], '-') AS file_token
FROM enabled
