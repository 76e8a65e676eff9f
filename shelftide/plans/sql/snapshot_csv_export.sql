-- uses: kept_rows
SELECT date || '-' || replace(replace(replace(platform, '%', '%25'), '/', '%2F'), ':', '%3A') || '.csv' AS file_name,
       item_id,
       coalesce(product_name, '') AS product_name,
       coalesce(seller_name, '') AS seller_name,
       coalesce(array_to_string(platform_category_ids, '|'), '') AS platform_category_ids,
       if(isfinite(promo_price), promo_price, NULL) AS promo_price, units_sold,
       if(in_stock, 'yes', 'no') AS in_stock, if(is_sponsored, 'yes', 'no') AS is_sponsored,
       coalesce(array_to_string(query_bucket, ','), '') AS query_bucket,
       strftime(collected_at, '%Y-%m-%dT%H:%M:%S') AS collected_at
FROM kept_rows
