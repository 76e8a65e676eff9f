-- uses: history
SELECT date, platform, item_id, prev_sku_id, sku_id, variant_changed FROM history
