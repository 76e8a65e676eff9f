-- uses: merged_listings
SELECT date, platform, item_id, file_name, pos, subcategory, sku_id, product_name, promo_price, is_sponsored,
       sightings, query_bucket
FROM merged_listings
