-- uses: brand_daily
SELECT date, brand_name, sku_count, share_of_shelf_pct FROM brand_daily
