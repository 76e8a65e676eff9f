-- uses: history
WITH priced AS (
    SELECT platform, item_id, count(*) AS days, min(date) AS first_date, max(date) AS last_date,
           first(promo_price ORDER BY date) AS first_price, last(promo_price ORDER BY date) AS latest_price,
           round_even((@SCALED(latest_price) - @SCALED(first_price)) / 100, 0) / 100 AS change,
           if(first_price > 0, round_even(1000 * @SCALED(change) / @SCALED(first_price), 0) / 10, NULL) AS change_pct,
           min(promo_price) AS low, max(promo_price) AS high
    FROM history
    WHERE promo_price IS NOT NULL
    GROUP BY platform, item_id
)
SELECT *, abs(change) >= 0.5 AND NOT variant_switched AS price_changed
FROM priced
JOIN (SELECT platform, item_id, bool_or(variant_changed) AS variant_switched FROM history GROUP BY ALL)
    USING (platform, item_id)
WHERE days >= 2
