-- uses: history
SELECT date, platform, count(*) AS promoted, median(discount_pct) AS median_discount_pct,
       round_even(1000 * count(*) FILTER (discount_pct > 50) / count(*), 0) / 10 AS over_50_pct,
       round_even(1000 * count(*) FILTER (discount_pct > 80) / count(*), 0) / 10 AS over_80_pct
FROM history
WHERE discount_pct > 0
GROUP BY date, platform
