-- uses: newest_rows, alias_table
WITH mentions AS (
    SELECT brand_name, unnest(list_distinct(regexp_split_to_array(lower(product_name), '[^a-z0-9]+'))) AS word
    FROM newest_rows
    WHERE @HAS_TEXT(brand_name)
), totals AS (
    SELECT word, count(*) FILTER (brand_name <> 'Unbranded') AS branded_listings,
           count(*) FILTER (brand_name = 'Unbranded') AS unbranded_listings
    FROM mentions
    GROUP BY word
)
SELECT word, brand_name, branded_listings, count(*) AS agreeing_listings, unbranded_listings
FROM mentions JOIN totals USING (word)
WHERE length(word) >= 3 AND word NOT IN (SELECT alias FROM alias_table) AND brand_name <> 'Unbranded'
  AND branded_listings >= 3 AND unbranded_listings >= 1
GROUP BY ALL
HAVING count(*) > branded_listings / 2
