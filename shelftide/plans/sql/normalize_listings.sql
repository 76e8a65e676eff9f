-- uses: payload_target_join, brand_from_title, price_reconcile, clean_sold_counts, clean_ratings_and_counts
-- uses: clean_flags, clean_urls
SELECT file_name, pos, date, platform, @CLEAN(i.item_id) AS item_id, @CLEAN(i.sku_id) AS sku_id, product_name,
       coalesce(a.brand_name, b.brand_name) AS brand_name, t.brand_raw, t.seller_name,
       @CLEAN(i.seller_id) AS seller_id, category, subcategory, categories AS platform_category_ids, retail_price,
       promo_price, discount_pct, 'THB' AS currency, units_sold, units_sold_raw, rating, review_count, f.in_stock,
       f.is_sponsored, t.location, url, bucket AS query_bucket
FROM payload_items i
JOIN payload_target_join USING (file_name)
JOIN clean_text t USING (file_name, pos)
JOIN brand_alias_join a USING (file_name, pos)
LEFT JOIN brand_from_title b USING (file_name, pos)
JOIN price_reconcile USING (file_name, pos)
JOIN clean_sold_counts USING (file_name, pos)
JOIN clean_ratings_and_counts USING (file_name, pos)
JOIN clean_flags f USING (file_name, pos)
JOIN clean_urls USING (file_name, pos)
WHERE status = 'matched' AND @CLEAN(i.item_id) <> ''
