-- uses: kept_rows
SELECT date, platform, count(*) AS listings, count(*) FILTER (@HAS_TEXT(product_name)) AS named,
       count(*) FILTER (NOT isnan(promo_price)) AS priced,
       CASE WHEN named < listings / 2 THEN 'product_name' WHEN priced < listings / 2 THEN 'promo_price' END
           AS failed_field,
       failed_field IS NULL AS passed
FROM kept_rows
GROUP BY date, platform
