-- uses: payload_items
SELECT file_name, pos, @PRICE(price) AS price, @PRICE(original_price) AS original_price FROM payload_items
