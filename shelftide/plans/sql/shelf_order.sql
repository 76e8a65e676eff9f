-- uses: kept_rows
SELECT date, platform, item_id, subcategory, units_sold,
       row_number() OVER (PARTITION BY date, platform ORDER BY subcategory, coalesce(units_sold, 0) DESC, item_id)
           AS position,
       row_number() OVER (PARTITION BY date, platform, subcategory ORDER BY coalesce(units_sold, 0) DESC, item_id)
           AS shelf_rank
FROM (SELECT * REPLACE (coalesce(subcategory, '') AS subcategory) FROM kept_rows)
