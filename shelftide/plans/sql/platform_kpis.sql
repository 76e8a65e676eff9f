-- uses: latest
SELECT platform, count(*) AS skus, round_even(median(@SCALED(promo_price)) / 100, 0) / 100 AS median_promo,
       round_even(sum(@SCALED(discount_pct)) / (1000 * count(discount_pct)), 0) / 10 AS avg_discount,
       count(DISTINCT brand_name) AS brands, count(DISTINCT seller_name) AS sellers
FROM latest
GROUP BY platform
