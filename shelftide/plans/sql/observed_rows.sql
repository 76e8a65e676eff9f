-- uses: scoped_rows
SELECT date, platform, item_id, units_sold, review_count, collected_at, src_seq, loaded_at,
       coalesce(COLUMNS(['sku_id', 'product_name', 'brand_name', 'brand_raw', 'seller_name', 'seller_id', 'category',
                         'subcategory', 'currency', 'units_sold_raw', 'location', 'url']), ''),
       coalesce(COLUMNS(['in_stock', 'is_sponsored']), false),
       coalesce(array_to_string(platform_category_ids, '|'), '') AS platform_category_ids,
       coalesce(array_to_string(query_bucket, ','), '') AS query_bucket,
       if(isfinite(retail_price), retail_price, NULL) AS retail_price,
       if(isfinite(promo_price), promo_price, NULL) AS promo_price,
       if(isfinite(discount_pct), discount_pct, NULL) AS discount_pct,
       if(isfinite(rating), rating, NULL) AS rating
FROM scoped_rows
QUALIFY row_number() OVER (PARTITION BY date, platform, item_id ORDER BY collected_at DESC, src_seq DESC) = 1
