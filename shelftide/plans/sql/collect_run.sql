-- uses: logged_runs
WITH items AS (
    SELECT collector_id, run_date, platform, response_id, generate_subscripts(items, 1) AS pos, unnest(items) AS item
    FROM triaged_responses
), fields AS (
    SELECT *, item->>'itemId' AS id, item->>'name' AS title, item->>'price' AS asked, item->>'originalPrice' AS listed,
           item->>'isSponsored' AS paid, item->>'adFlag' AS advert
    FROM items
), winners AS (
    SELECT *, @PRICE(asked) AS promo, greatest(promo, @PRICE(listed)) AS retail
    FROM fields
    WHERE @CLEAN(id) <> ''
    QUALIFY row_number() OVER (PARTITION BY collector_id, run_date, platform, @CLEAN(id) ORDER BY response_id, pos) = 1
)
SELECT collector_id, run_date, platform, requests, walled, count(id) AS listings,
       count(id) FILTER (@FLAG(paid) OR @FLAG(advert)) AS sponsored,
       count(id) FILTER (round_even(100 * (retail - promo) / retail * 10, 0) > 0) AS promoted,
       CASE WHEN listings = 0 AND walled THEN 'blocked'
            WHEN listings = 0 THEN 'empty'
            WHEN least(count(id) FILTER (@CLEAN(title) <> ''), count(promo)) < listings / 2 THEN 'rejected'
            ELSE 'written' END AS outcome,
       CASE outcome WHEN 'written' THEN 0 WHEN 'blocked' THEN 2 ELSE 1 END AS exit_code
FROM logged_runs LEFT JOIN winners USING (collector_id, run_date, platform)
GROUP BY collector_id, run_date, platform, requests, walled
