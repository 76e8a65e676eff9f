-- uses: own_brand_flag
WITH offers AS (
    SELECT * FROM latest JOIN own_brand_flag USING (platform, item_id, brand_name)
    WHERE NOT is_sponsored AND promo_price > 0 AND @HAS_TEXT(subcategory)
)
SELECT o.platform, o.item_id, o.brand_name, o.subcategory, o.promo_price, count(r.item_id) AS rivals,
       count(*) FILTER (r.promo_price < o.promo_price) AS cheaper_rivals, median(r.promo_price) AS rival_median,
       o.promo_price / median(r.promo_price) AS price_ratio
FROM offers o LEFT JOIN offers r ON r.platform = o.platform AND r.subcategory = o.subcategory AND NOT r.is_mine
WHERE o.is_mine
GROUP BY o.platform, o.item_id, o.brand_name, o.subcategory, o.promo_price
