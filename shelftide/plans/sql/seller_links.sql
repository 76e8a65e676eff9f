-- uses: matched_pairs
-- `price_move_intervals` without its resampled bounds.
SELECT date, platform, count(*) AS pairs, count(DISTINCT if(@HAS_TEXT(seller_id), seller_id, '')) AS sellers,
       geomean(promo_price / prev_promo) AS link
FROM matched_pairs
GROUP BY ALL
