-- uses: market_daily
WITH calendar AS (
    SELECT platform,
           unnest(generate_series(min(min(date)) OVER (), max(max(date)) OVER (), INTERVAL 1 DAY))::DATE AS date
    FROM market_daily
    GROUP BY platform
)
SELECT date, platform, skus IS NOT NULL AS collected, m.* EXCLUDE (date, platform)
FROM calendar LEFT JOIN market_daily m USING (date, platform)
