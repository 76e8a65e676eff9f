-- uses: price_changes
SELECT platform, item_id, date, prev_date, product_name, brand_name, seller_name, prev_promo
FROM price_changes
WHERE status = 'gone'
