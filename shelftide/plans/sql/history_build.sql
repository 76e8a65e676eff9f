-- uses: history
SELECT date, platform, item_id, sku_id, product_name, brand_name, brand_raw, seller_name, seller_id, category,
       subcategory, platform_category_ids, retail_price, promo_price, discount_pct, currency, units_sold,
       units_sold_raw, rating, review_count, in_stock, is_sponsored, location, url, query_bucket, collected_at,
       prev_date, prev_promo, prev_retail, prev_discount_pct, promo_change, promo_change_pct, discount_pct_change,
       units_sold_delta, prev_sku_id, variant_changed
FROM history
