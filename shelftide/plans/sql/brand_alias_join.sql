-- uses: clean_text, alias_table, placeholder_brands
SELECT file_name, pos, brand_raw, coalesce(canonical, if(word IS NULL, brand_raw, NULL)) AS brand_name,
       CASE WHEN alias IS NOT NULL THEN 'alias' WHEN word IS NOT NULL THEN 'placeholder' ELSE 'passthrough' END
           AS resolved_by
FROM clean_text
LEFT JOIN alias_table ON alias = lower(brand_raw)
LEFT JOIN placeholder_brands ON word = lower(brand_raw)
