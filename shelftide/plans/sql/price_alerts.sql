-- uses: history
SELECT date, platform, item_id, brand_name, seller_name, prev_date, prev_promo, promo_price, promo_change_pct
FROM history
WHERE status = 'price_drop' AND promo_change_pct <= -10
