-- uses: price_changes
SELECT status,
       (row_number() OVER (PARTITION BY status
                           ORDER BY if(status = 'price_drop', 1, -1) * promo_change_pct, platform, item_id))::INT
           AS rank,
       platform, item_id, product_name, brand_name, prev_promo, promo_price, promo_change, promo_change_pct
FROM price_changes
WHERE status IN ('price_drop', 'price_rise') AND promo_change_pct IS NOT NULL
QUALIFY rank <= 20
