SELECT platform, item_id, min(date) OVER listing AS first_date, date AS last_date,
       count(DISTINCT date) OVER listing AS days_seen,
       sku_id, product_name, seller_name, promo_price, retail_price, units_sold
FROM snapshot_rows
WINDOW listing AS (PARTITION BY platform, item_id)
QUALIFY row_number() OVER (PARTITION BY platform, item_id ORDER BY date DESC, collected_at DESC, src_seq DESC) = 1
