-- uses: collected_snapshots as new_snapshots, overlaid_rows as snapshot_rows, published_totals
SELECT * FROM published_totals
