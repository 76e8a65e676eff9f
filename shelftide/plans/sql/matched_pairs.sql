-- uses: history
SELECT * FROM history
SEMI JOIN (
    SELECT date, platform, lag(date) OVER (PARTITION BY platform ORDER BY date) AS prev_date
    FROM history GROUP BY date, platform
) USING (date, platform, prev_date)
WHERE NOT is_sponsored AND @HAS_TEXT(sku_id) AND sku_id = prev_sku_id AND promo_price > 0 AND prev_promo > 0
