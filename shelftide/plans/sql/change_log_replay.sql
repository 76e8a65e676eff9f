-- uses: all_changes
SELECT date, platform, item_id, prev_date, status, promo_event, prev_promo, promo_price, promo_change, promo_change_pct
FROM all_changes
