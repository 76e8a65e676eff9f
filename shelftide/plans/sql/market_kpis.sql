-- uses: latest
SELECT (SELECT count(*) FROM latest) AS n_skus, count(*) AS n_organic,
       count(DISTINCT brand_name) AS n_brands, count(DISTINCT seller_name) AS n_sellers,
       round_even(median(@SCALED(promo_price)) / 100, 0) / 100 AS median_promo,
       round_even(median(@SCALED(retail_price)) / 100, 0) / 100 AS median_retail,
       round_even(sum(@SCALED(discount_pct)) / (1000 * count(discount_pct)), 0) / 10 AS avg_discount,
       round_even(1000 * count(*) FILTER (discount_pct > 0) / nullif(count(*), 0), 0) / 10 AS promo_penetration,
       round_even(sum(@SCALED(rating)) / (100 * count(rating)), 0) / 100 AS avg_rating,
       coalesce(sum(review_count), 0)::BIGINT AS total_reviews
FROM latest
WHERE NOT is_sponsored
