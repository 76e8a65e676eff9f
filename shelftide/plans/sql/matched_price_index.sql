-- uses: history
WITH days AS (
    SELECT date, platform, lag(date) OVER (PARTITION BY platform ORDER BY date) AS prev_date
    FROM history
    GROUP BY date, platform
), pairs AS (
    SELECT date, platform, prev_date, promo_price / prev_promo AS relative
    FROM history
    WHERE NOT is_sponsored AND @HAS_TEXT(sku_id) AND sku_id = prev_sku_id AND promo_price > 0 AND prev_promo > 0
), links AS (
    SELECT date, platform, count(relative) AS pairs, coalesce(geomean(relative), 1) AS link
    FROM days LEFT JOIN pairs USING (date, platform, prev_date)
    GROUP BY date, platform
)
SELECT *, 100 * product(link) OVER (PARTITION BY platform ORDER BY date) AS price_index FROM links
