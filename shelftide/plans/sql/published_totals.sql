-- uses: history_build, latest_snapshot, price_changes, brand_daily, seller_daily, subcategory_daily, market_daily
-- uses: quality_metrics, listing_cards
WITH outputs (output, date, price, sold) AS (
    SELECT 'products_master', date, promo_price, units_sold_delta FROM history_build
    UNION ALL SELECT 'latest', date, promo_price, units_sold_delta FROM latest_snapshot
    UNION ALL SELECT 'price_changes', date, promo_price, units_sold_delta FROM price_changes
    UNION ALL SELECT 'brand_daily', date, median_promo_price, units_sold_delta FROM brand_daily
    UNION ALL SELECT 'seller_daily', date, median_promo_price, units_sold_delta FROM seller_daily
    UNION ALL SELECT 'subcategory_daily', date, median_promo_price, units_sold_delta FROM subcategory_daily
    UNION ALL SELECT 'market_daily', date, median_promo_price, NULL FROM market_daily
    UNION ALL SELECT 'data_quality', (SELECT max(date) FROM history), NULL, NULL FROM quality_metrics
    UNION ALL SELECT 'report', (SELECT max(date) FROM history), promo, sold_d FROM listing_cards
)
SELECT output, date, count(*) AS row_count, coalesce(sum(price), 0) AS price_sum,
       coalesce(sum(sold), 0)::BIGINT AS sold_delta
FROM outputs
GROUP BY ALL
