-- uses: merged_listings
SELECT * EXCLUDE (file_name, pos, sightings)
FROM merged_listings
WINDOW snapshot AS (PARTITION BY date, platform)
QUALIFY avg((product_name <> '')::INT) OVER snapshot >= 0.5 AND avg((promo_price IS NOT NULL)::INT) OVER snapshot >= 0.5
