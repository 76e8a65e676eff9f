-- uses: history, alias_table, placeholder_brands
WITH cleaned AS (
    SELECT date, platform, item_id, brand_name, @CLEAN(brand_raw) AS typed, lower(@CLEAN(product_name)) AS title
    FROM history
), titled AS (
    SELECT title, first(canonical ORDER BY length(alias) DESC, first_listed) AS title_brand
    FROM (SELECT DISTINCT title FROM cleaned WHERE lower(typed) IN (FROM placeholder_brands))
    JOIN alias_table ON CASE WHEN length(alias) >= 3 AND contains(title, alias)
                             THEN regexp_matches(title, '(^|[^a-z0-9])\Q' || alias || '\E([^a-z0-9]|$)') END
    GROUP BY title
), resolved AS (
    SELECT *, brand_name AS old_brand,
           coalesce(canonical, if(lower(typed) IN (FROM placeholder_brands), title_brand, typed), 'Unbranded')
               AS new_brand
    FROM cleaned LEFT JOIN alias_table ON alias = lower(typed) LEFT JOIN titled USING (title)
)
SELECT old_brand, new_brand, count(*) AS history_rows, count(DISTINCT (platform, item_id)) AS listings,
       min(date) AS first_date, max(date) AS last_date
FROM resolved
WHERE old_brand <> new_brand
GROUP BY ALL
