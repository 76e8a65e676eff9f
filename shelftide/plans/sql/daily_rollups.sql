-- uses: history
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY date) AS market_size,
           unnest(['brands', 'sellers', 'subcats']) AS board, unnest([brand_name, seller_name, subcategory]) AS name
    FROM history
    WHERE NOT is_sponsored
)
SELECT board, date, name, count(*) AS sku_count,
       round_even(median(@SCALED(promo_price)) / 100, 0) / 100 AS median_promo_price,
       round_even(min(@SCALED(promo_price)) / 100, 0) / 100 AS min_promo_price,
       round_even(sum(@SCALED(discount_pct)) / (1000 * count(discount_pct)), 0) / 10 AS avg_discount_pct,
       count(*) FILTER (discount_pct > 0) AS promo_sku_count,
       round_even(sum(@SCALED(rating)) / (100 * count(rating)), 0) / 100 AS avg_rating,
       coalesce(sum(review_count), 0)::BIGINT AS total_reviews,
       coalesce(sum(units_sold), 0)::BIGINT AS units_sold_total,
       coalesce(sum(units_sold_delta), 0)::BIGINT AS units_sold_delta,
       @MONEY_SUM(scaled_sales) AS revenue_proxy,
       round_even(1000 * count(*) / any_value(market_size), 0) / 10 AS share_of_shelf_pct,
       round_even(1000 * promo_sku_count / sku_count, 0) / 10 AS promo_penetration_pct
FROM entries
WHERE @HAS_TEXT(name)
GROUP BY board, date, name
