-- uses: payload_items
SELECT file_name, pos, @FLAG(in_stock) AS in_stock, @FLAG(is_sponsored) OR @FLAG(ad_flag) AS is_sponsored
FROM payload_items
