-- uses: kept_rows
SELECT date, platform, item_id, sku_id, product_name, subcategory, retail_price, promo_price, units_sold,
       review_count, collected_at
FROM kept_rows
QUALIFY collected_at = max(collected_at) OVER (PARTITION BY date, platform)
