-- uses: campaign_detection
WITH members AS (
    SELECT c.platform, start_date, close_date, m.prev_date AS eve, item_id, sku_id,
           if(promo_price - prev_promo <= -0.5, 'cut', 'held') AS cohort
    FROM campaign_detection c
    JOIN matched_cohort m ON m.platform = c.platform AND m.date = start_date
    JOIN history h ON h.platform = c.platform AND h.date = start_date AND h.prev_date = m.prev_date
    WHERE @HAS_TEXT(sku_id) AND sku_id = prev_sku_id AND promo_price - prev_promo < 0.5
)
SELECT platform, start_date, cohort,
       CASE date WHEN eve THEN 'before' WHEN close_date THEN 'after' ELSE 'during' END AS phase,
       count(DISTINCT item_id) AS listings, count(*) AS observations, avg(discount_pct) AS avg_discount_pct,
       sum(greatest(units_sold_delta, 0)) / sum(date - prev_date) FILTER (units_sold_delta IS NOT NULL) AS units_per_day
FROM members JOIN history USING (platform, item_id, sku_id)
WHERE date BETWEEN eve AND coalesce(close_date, date)
GROUP BY ALL
