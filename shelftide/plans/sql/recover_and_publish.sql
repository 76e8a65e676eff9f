-- uses: reshaped_items as page_items, rebuilt_snapshots as new_snapshots, overlaid_rows as snapshot_rows
-- uses: published_totals
SELECT * FROM published_totals
