-- uses: daily_rollups
SELECT board, row_number() OVER (PARTITION BY board ORDER BY sku_count DESC, name) AS rank, * EXCLUDE (board, date)
FROM daily_rollups
WHERE date = (SELECT max(date) FROM history)
QUALIFY board <> 'sellers' OR rank <= 60
