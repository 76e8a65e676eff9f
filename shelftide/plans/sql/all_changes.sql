-- uses: history, collection_calendar
SELECT date, prev_date, platform, item_id, product_name, brand_name, seller_name, subcategory, prev_retail,
       retail_price, prev_promo, promo_price, promo_change, promo_change_pct, prev_discount_pct, discount_pct,
       discount_pct_change, units_sold_delta, status, promo_event, variant_changed, prev_sku_id, sku_id, url
FROM history
WHERE status <> 'unchanged'
UNION ALL
SELECT c.date, h.date, platform, item_id, product_name, brand_name, seller_name, subcategory, retail_price,
       NULL, promo_price, NULL, NULL, NULL, discount_pct, NULL,
       NULL, NULL, 'gone', 'n/a', variant_changed, prev_sku_id, sku_id, url
FROM history h JOIN collection_calendar c ON c.prev_date = h.date
WHERE EXISTS (FROM history n WHERE n.date = c.date AND n.platform = h.platform)
  AND NOT EXISTS (FROM history n WHERE n.date = c.date AND n.platform = h.platform AND n.item_id = h.item_id)
