-- uses: latest, alias_table
SELECT platform, item_id, brand_name,
       lower(@CLEAN(brand_name)) IN (SELECT lower(canonical) FROM alias_table WHERE is_mine) AS is_mine
FROM latest
