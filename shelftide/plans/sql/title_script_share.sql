-- uses: kept_rows
SELECT date, platform, count(*) AS listings,
       count(*) FILTER (regexp_matches(product_name, '[\x{0E01}-\x{0E59}]')) AS thai_titles,
       round_even(1000 * thai_titles / listings, 0) / 10 AS thai_pct
FROM kept_rows
GROUP BY date, platform
