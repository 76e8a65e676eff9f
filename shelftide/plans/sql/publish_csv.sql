-- uses: history_build, latest_snapshot, price_changes, brand_daily, seller_daily, subcategory_daily, market_daily
-- uses: quality_metrics
WITH listings AS (
    SELECT 'products_master' AS name, date, platform, item_id, promo_price FROM history_build
    UNION ALL SELECT 'latest', date, platform, item_id, promo_price FROM latest_snapshot
), series AS (
    SELECT 'brand_daily' AS name, date, sku_count, brand_name AS label, median_promo_price FROM brand_daily
    UNION ALL SELECT 'seller_daily', date, sku_count, seller_name, median_promo_price FROM seller_daily
    UNION ALL SELECT 'subcategory_daily', date, sku_count, subcategory, median_promo_price FROM subcategory_daily
    UNION ALL SELECT 'market_daily', date, 0, platform, median_promo_price FROM market_daily
), records AS (
    SELECT name, date, platform || ':' || item_id AS label, promo_price AS price,
           row_number() OVER (PARTITION BY name ORDER BY platform || ':' || item_id, platform, date) AS record_no
    FROM listings
    UNION ALL
    SELECT name, date, label, median_promo_price,
           row_number() OVER (PARTITION BY name ORDER BY date, sku_count DESC, label)
    FROM series
    UNION ALL
    SELECT 'price_changes', date, platform || ':' || item_id, promo_price, row_number() OVER (ORDER BY
        list_position(['price_drop', 'promo_started', 'price_rise', 'promo_ended', 'new', 'gone', 'variant_switch'],
                      status),
        promo_change_pct NULLS LAST, platform, item_id)
    FROM price_changes
    UNION ALL
    SELECT 'data_quality', NULL, metric, NULL, row_number() OVER (ORDER BY list_position([
        'raw_rows_read', 'duplicate_rows_dropped', 'rows_in_master', 'unique_skus', 'collection_dates', 'latest_date',
        'days_since_collection', 'skus_in_latest', 'sponsored_in_latest', 'platforms_in_latest',
        'platforms_excluded_by_config', 'platforms_missing_today', 'missing_product_name', 'missing_retail_price',
        'missing_promo_price', 'missing_date', 'missing_seller_name', 'missing_brand_name', 'missing_category',
        'missing_subcategory', 'missing_review_count', 'no_units_sold_shown', 'no_rating_shown',
        'unparsed_sold_strings', 'comparison_available'], metric))
    FROM quality_metrics
)
SELECT name || '.csv' AS file_name, record_no, date, label, round_even(price * 100, 0) / 100 AS price FROM records
