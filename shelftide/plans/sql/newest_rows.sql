-- uses: history
SELECT *, min(date) OVER (PARTITION BY platform, item_id) AS first_date
FROM history
QUALIFY date = max(date) OVER (PARTITION BY platform, item_id)
