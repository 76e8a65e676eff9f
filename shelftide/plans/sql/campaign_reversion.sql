-- uses: history
SELECT c.platform, c.date AS cut_date, c.date + 3 AS end_date, count(*) AS cut_listings,
       count(e.promo_price) AS still_listed, count(*) FILTER (e.promo_price - c.promo_price >= 0.5) AS rose,
       count(*) FILTER (e.promo_price - c.promo_price >= 0.5 AND abs(e.promo_price - c.prev_promo) < 0.5) AS restored,
       round_even(1000 * rose / nullif(still_listed, 0), 0) / 10 AS rose_pct,
       round_even(1000 * restored / nullif(rose, 0), 0) / 10 AS restored_pct,
       count(DISTINCT c.seller_name) FILTER (@HAS_TEXT(c.seller_name)) AS sellers,
       count(DISTINCT c.brand_name) FILTER (@HAS_TEXT(c.brand_name)) AS brands
FROM history c LEFT JOIN history e ON e.platform = c.platform AND e.item_id = c.item_id AND e.date = c.date + 3
WHERE c.status = 'price_drop' AND EXISTS (FROM history p WHERE p.platform = c.platform AND p.date = c.date + 3)
GROUP BY c.platform, c.date
