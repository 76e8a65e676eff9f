-- uses: collection_calendar
SELECT date, platform, prev_date, count(*) AS cohort, count(*) FILTER (abs(promo_price - prev_promo) < 0.5) AS flat,
       count(*) FILTER (promo_price - prev_promo <= -0.5) AS falling,
       count(*) FILTER (promo_price - prev_promo >= 0.5) AS rising
FROM history JOIN collection_calendar USING (date, prev_date)
WHERE @HAS_TEXT(sku_id) AND sku_id = prev_sku_id AND promo_price IS NOT NULL AND prev_promo IS NOT NULL
GROUP BY ALL
