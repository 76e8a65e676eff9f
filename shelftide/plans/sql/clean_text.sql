-- uses: payload_items
SELECT file_name, pos, @CLEAN(name) AS product_name, @CLEAN(brand_name) AS brand_raw,
       @CLEAN(seller_name) AS seller_name, @CLEAN(location) AS location
FROM payload_items
