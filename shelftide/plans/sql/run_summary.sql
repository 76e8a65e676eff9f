-- uses: market_daily
SELECT date, platform, lag(date) OVER w AS prev_date, skus, skus - lag(skus) OVER w AS skus_change,
       median_promo_price, round(median_promo_price - lag(median_promo_price) OVER w, 2) AS median_change,
       promo_penetration_pct,
       round(promo_penetration_pct - lag(promo_penetration_pct) OVER w, 1) AS promo_penetration_change,
       coalesce(4 * skus < 3 * lag(skus) OVER w, false) AS shelf_shrank
FROM market_daily
WINDOW w AS (PARTITION BY platform ORDER BY date)
