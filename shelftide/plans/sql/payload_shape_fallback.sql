-- uses: merged_listings
WITH shapes AS (
    SELECT date, platform, item_id, json_extract_string(item, ['$.name', '$.price', '$.originalPrice']) AS usual,
           json_extract_string(item, ['$.cardTitle', '$.priceInfo.now', '$.priceInfo.was']) AS moved,
           coalesce(usual[1], moved[1]) AS title, coalesce(usual[2], moved[2]) AS asked,
           coalesce(usual[3], moved[3]) AS listed
    FROM merged_listings JOIN page_items USING (file_name, pos)
)
SELECT date, platform, item_id, @CLEAN(title) AS product_name, @PRICE(asked) AS promo_price,
       greatest(promo_price, @PRICE(listed)) AS retail_price,
       coalesce(round_even(100 * (retail_price - promo_price) / retail_price * 10, 0) / 10, 0) AS discount_pct,
       list_count([title, asked, listed]) > list_count(usual) AS used_fallback
FROM shapes
