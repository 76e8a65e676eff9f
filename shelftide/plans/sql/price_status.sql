-- uses: history
SELECT date, platform, item_id, prev_date, promo_change, variant_changed, status FROM history
