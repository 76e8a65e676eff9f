SELECT * FROM snapshot_rows
QUALIFY row_number() OVER (PARTITION BY date, platform, item_id ORDER BY collected_at DESC, src_seq DESC) = 1
