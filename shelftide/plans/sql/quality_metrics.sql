-- uses: latest, freshness, excluded_platforms, lapsed_platforms
WITH gaps AS (
    UNPIVOT (
        SELECT coalesce(COLUMNS(['product_name', 'retail_price', 'promo_price', 'date', 'seller_name', 'brand_name',
                                 'category', 'subcategory', 'review_count', 'units_sold', 'rating'])::VARCHAR, '')
        FROM latest
    ) ON COLUMNS(*) INTO NAME field VALUE cell
), missing AS (
    SELECT field, field IN ('units_sold', 'rating') AS optional, count(*) FILTER (NOT @HAS_TEXT(cell)) AS n,
           count(*) AS total
    FROM gaps
    GROUP BY field
), metrics(metric, value, flagged) AS (
    SELECT 'raw_rows_read', count(*)::VARCHAR, false FROM snapshot_rows
    UNION ALL SELECT 'duplicate_rows_dropped', count(*) - (SELECT count(*) FROM history), false FROM scoped_rows
    UNION ALL SELECT 'rows_in_master', count(*), false FROM history
    UNION ALL SELECT 'unique_skus', count(DISTINCT (platform, item_id)), false FROM history
    UNION ALL SELECT 'collection_dates', date_count, false FROM freshness
    UNION ALL SELECT 'latest_date', latest_date, false FROM freshness
    UNION ALL SELECT 'days_since_collection', days_old, is_stale FROM freshness
    UNION ALL SELECT 'comparison_available', 'no', false FROM freshness WHERE date_count = 1
    UNION ALL SELECT 'skus_in_latest', count(*), false FROM latest
    UNION ALL SELECT 'sponsored_in_latest', count(*), false FROM latest WHERE is_sponsored
    UNION ALL SELECT 'platforms_in_latest', string_agg(DISTINCT platform, ', ' ORDER BY platform), false FROM latest
    UNION ALL SELECT 'platforms_excluded_by_config', string_agg(platform, ', ' ORDER BY platform), false
              FROM excluded_platforms
    UNION ALL SELECT 'platforms_missing_today', string_agg(platform, ', ' ORDER BY platform), true FROM lapsed_platforms
    UNION ALL SELECT 'missing_' || field, n, 10 * n > total FROM missing WHERE NOT optional
    UNION ALL SELECT 'no_' || field || '_shown', n, false FROM missing WHERE optional
    UNION ALL SELECT 'unparsed_sold_strings', count(*), false FROM latest
              WHERE units_sold IS NULL AND @HAS_TEXT(units_sold_raw)
)
SELECT * FROM metrics WHERE value IS NOT NULL
