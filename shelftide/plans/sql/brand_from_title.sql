-- uses: brand_alias_join
WITH titles AS (
    SELECT file_name, pos, lower(product_name) AS title
    FROM clean_text JOIN brand_alias_join USING (file_name, pos)
    WHERE resolved_by = 'placeholder'
)
SELECT file_name, pos, alias AS matched_alias, coalesce(canonical, 'Unbranded') AS brand_name
FROM titles
LEFT JOIN alias_table ON CASE WHEN length(alias) >= 3 AND contains(title, alias)
                              THEN regexp_matches(title, '(^|[^a-z0-9])\Q' || alias || '\E([^a-z0-9]|$)') END
QUALIFY row_number() OVER (PARTITION BY file_name, pos ORDER BY length(alias) DESC, first_listed) = 1
