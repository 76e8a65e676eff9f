-- uses: page_items
SELECT file_name, pos, item->>'itemId' AS item_id, item->>'skuId' AS sku_id, item->>'name' AS name,
       item->>'brandName' AS brand_name, item->>'sellerName' AS seller_name, item->>'sellerId' AS seller_id,
       item->>'price' AS price, item->>'originalPrice' AS original_price,
       item->>'itemSoldCntShow' AS item_sold_cnt_show, item->>'ratingScore' AS rating_score, item->>'review' AS review,
       item->>'inStock' AS in_stock, item->>'isSponsored' AS is_sponsored, item->>'adFlag' AS ad_flag,
       item->>'location' AS location, item->>'itemUrl' AS item_url,
       coalesce(array_to_string(item->>'$.categories[*]', '|'), '') AS categories
FROM page_items
