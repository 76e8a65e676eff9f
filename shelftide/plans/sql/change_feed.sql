-- uses: price_changes
SELECT (row_number() OVER (ORDER BY
           list_position(['price_drop', 'promo_started', 'price_rise', 'promo_ended', 'new', 'gone', 'variant_switch'],
                         status),
           promo_change_pct NULLS LAST, platform, item_id))::INT AS rank, *
FROM price_changes
QUALIFY rank <= 400
