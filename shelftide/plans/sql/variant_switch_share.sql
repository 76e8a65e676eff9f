-- uses: history
SELECT date, platform, count(*) AS apparent_moves, count(*) FILTER (variant_changed) AS variant_switches,
       round_even(1000 * variant_switches / apparent_moves, 0) / 10 AS switch_pct
FROM history
WHERE abs(promo_price - prev_promo) >= 0.5
GROUP BY date, platform
