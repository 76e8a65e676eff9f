-- uses: kept_rows
SELECT *
FROM (SELECT date, platform, count(*) AS raw_rows, count(DISTINCT collected_at) AS runs FROM snapshot_rows GROUP BY ALL)
JOIN (
    SELECT date, platform, count(*) AS listings, count(*) FILTER (is_sponsored) AS sponsored,
           count(*) FILTER (discount_pct > 0 AND NOT isnan(discount_pct)) AS promoted
    FROM kept_rows
    GROUP BY ALL
) USING (date, platform)
