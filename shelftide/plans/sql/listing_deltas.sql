-- uses: history
SELECT date, platform, item_id, prev_date, prev_promo, prev_retail, prev_discount_pct, prev_units_sold, prev_sku_id,
       promo_change, promo_change_pct, discount_pct_change, units_sold_delta
FROM history
