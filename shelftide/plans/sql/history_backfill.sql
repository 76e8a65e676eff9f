-- uses: history
WITH marked AS (
    SELECT *, loaded_at::DATE > date AS late,
           lag(loaded_at::DATE > date) OVER (PARTITION BY platform, item_id ORDER BY date) AS follows_late
    FROM history
)
SELECT date, platform, item_id,
       CASE WHEN was_stored IS NULL THEN 'inserted' WHEN late THEN 'replaced' ELSE 'recomputed' END AS action,
       promo_price, prev_date, prev_promo, promo_change, units_sold_delta, variant_changed
FROM marked
LEFT JOIN (SELECT DISTINCT date, platform, item_id, true AS was_stored FROM scoped_rows WHERE loaded_at::DATE <= date)
    USING (date, platform, item_id)
WHERE late OR follows_late
