-- uses: observed_rows
WITH RECURSIVE priced AS MATERIALIZED (
    SELECT date, platform, item_id, sku_id, promo_price, discount_pct, retail_price,
           dense_rank() OVER (ORDER BY platform, item_id, sku_id) AS product,
           row_number() OVER (PARTITION BY platform, item_id, sku_id ORDER BY date) AS step
    FROM observed_rows
    WHERE promo_price > 0 AND @HAS_TEXT(sku_id)
), paths AS (
    -- The best sequence that ends at each level. Its merit is minus its cost, so the greatest one wins.
    SELECT DISTINCT product, 0::BIGINT AS step, promo_price AS level, {'merit': 0, 'levels': []::DOUBLE[]} AS path
    FROM priced
    UNION ALL
    SELECT product, step, level,
           {'merit': origin.merit - (abs(promo_price - level) >= 0.5)::INT, 'levels': origin.levels || [level]}
    FROM (
        SELECT product, step + 1 AS step, level,
               greatest(path, max({'merit': path.merit - 2, 'levels': path.levels}) OVER (PARTITION BY product))
                   AS origin
        FROM paths
    ) JOIN priced USING (product, step)
), best AS (
    SELECT product, max({'step': step, 'path': path}).path.levels AS levels FROM paths GROUP BY product
)
SELECT date, platform, item_id, sku_id, promo_price, discount_pct, levels[step] AS regular_price,
       100 * (regular_price - promo_price) / regular_price AS real_discount_pct,
       100 * (retail_price - regular_price) / regular_price AS list_markup_pct
FROM priced JOIN best USING (product)
