-- uses: rebuilt_snapshots, observed_rows
WITH collection AS (
    SELECT *, 'rebuilt' AS origin FROM rebuilt_snapshots
    WHERE lower(platform) IN (SELECT lower(@STRIP(platform)) FROM dashboard_platforms)
       OR NOT EXISTS (FROM dashboard_platforms)
    UNION ALL BY NAME
    SELECT *, 'stored' AS origin FROM observed_rows ANTI JOIN rebuilt_snapshots USING (date, platform)
), compared AS (
    SELECT *, row_number() OVER w = 1 AS is_new, promo_price - lag(promo_price) OVER w AS shift,
           units_sold - lag(units_sold) OVER w AS sold, lag(sku_id) OVER w AS prev_sku_id
    FROM collection
    WINDOW w AS (PARTITION BY platform, item_id ORDER BY date)
), marked AS (
    SELECT *, @HAS_TEXT(sku_id) AND @HAS_TEXT(prev_sku_id) AND sku_id <> prev_sku_id AS switched FROM compared
)
SELECT date, platform, origin, count(*) AS listings, count(*) FILTER (is_new) AS new_listings,
       count(*) FILTER (shift <= -0.5 AND NOT switched) AS price_drops,
       count(*) FILTER (shift >= 0.5 AND NOT switched) AS price_rises,
       count(*) FILTER (abs(shift) >= 0.5 AND switched) AS variant_switches,
       coalesce(sum(sold), 0)::BIGINT AS units_sold_delta
FROM marked
GROUP BY ALL
