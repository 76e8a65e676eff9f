-- uses: history
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY platform, item_id ORDER BY date)
              - row_number() OVER (PARTITION BY platform, item_id, sku_id, promo_price ORDER BY date) AS island
    FROM history
)
SELECT platform, item_id, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY platform, item_id ORDER BY min(date)) AS valid_to,
       max(date) AS last_seen, sku_id, promo_price, count(*) AS observations
FROM islands
GROUP BY platform, item_id, sku_id, promo_price, island
