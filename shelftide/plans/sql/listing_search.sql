-- uses: latest
SELECT row_number() OVER (ORDER BY promo_price NULLS LAST, platform, item_id) AS rank,
       platform, item_id, product_name, brand_name, seller_name, subcategory, promo_price
FROM latest
WHERE subcategory = 'Green Tea'
  AND (product_name ILIKE '%matcha%' OR brand_name ILIKE '%matcha%' OR seller_name ILIKE '%matcha%')
