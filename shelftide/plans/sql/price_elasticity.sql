-- uses: history
WITH points AS (
    SELECT subcategory, platform, item_id, sku_id, ln(promo_price) AS x, ln(1 + units_sold_delta) AS y
    FROM history
    WHERE NOT is_sponsored AND @HAS_TEXT(subcategory) AND @HAS_TEXT(sku_id) AND promo_price > 0
      AND prev_date = date - 1 AND units_sold_delta >= 0
), centred AS (
    SELECT *, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy
    FROM points
    WINDOW product AS (PARTITION BY subcategory, platform, item_id, sku_id)
    QUALIFY count(DISTINCT x) OVER product >= 2
)
SELECT subcategory, count(DISTINCT (platform, item_id, sku_id)) AS products, count(*) AS observations,
       sum(dx * dy) / sum(dx * dx) AS elasticity
FROM centred
GROUP BY subcategory
