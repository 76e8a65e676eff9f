-- uses: observed_rows
WITH offers AS (
    SELECT date, platform, item_id, subcategory, promo_price, rating, units_sold,
           count(*) OVER (PARTITION BY date, subcategory) AS shelf_offers,
           coalesce(rating, 0) AS stars, coalesce(units_sold, 0) AS sales
    FROM observed_rows
    WHERE NOT is_sponsored AND promo_price > 0 AND @HAS_TEXT(subcategory)
)
SELECT * EXCLUDE (stars, sales)
FROM offers o ANTI JOIN offers rival
  ON rival.date = o.date AND rival.subcategory = o.subcategory
 AND rival.promo_price <= o.promo_price AND rival.stars >= o.stars AND rival.sales >= o.sales
 AND (rival.promo_price < o.promo_price OR rival.stars > o.stars OR rival.sales > o.sales)
