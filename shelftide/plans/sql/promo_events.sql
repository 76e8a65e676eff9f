-- uses: history
SELECT date, platform, item_id, prev_discount_pct, discount_pct, promo_event FROM history
