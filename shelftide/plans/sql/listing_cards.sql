-- uses: latest
SELECT item_id AS id, platform AS plat, product_name AS name, brand_name AS brand, seller_name AS seller,
       subcategory AS subcat, round_even(@SCALED(retail_price) / 100, 0) / 100 AS retail,
       round_even(@SCALED(promo_price) / 100, 0) / 100 AS promo,
       round_even(@SCALED(discount_pct) / 1000, 0) / 10 AS disc, units_sold AS sold, units_sold_delta AS sold_d,
       round_even(@SCALED(rating) / 100, 0) / 100 AS rating, review_count AS reviews, is_sponsored AS spon,
       in_stock AS stock, url
FROM latest
