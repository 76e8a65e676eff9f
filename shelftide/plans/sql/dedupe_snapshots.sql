SELECT date, platform, item_id, src_seq, collected_at, sku_id, promo_price, review_count,
       count(*) OVER (PARTITION BY date, platform, item_id) - 1 AS rows_dropped
FROM snapshot_rows
QUALIFY row_number() OVER (PARTITION BY date, platform, item_id ORDER BY collected_at DESC, src_seq DESC) = 1
