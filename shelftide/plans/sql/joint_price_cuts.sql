-- uses: matched_pairs
WITH RECURSIVE cuts AS (
    SELECT platform, seller_id, date FROM matched_pairs
    WHERE @HAS_TEXT(seller_id)
    GROUP BY ALL
    HAVING 10 * count(*) FILTER (promo_price - prev_promo <= -0.5) >= count(*)
), habits AS MATERIALIZED (
    SELECT platform, seller_id, list(date ORDER BY date) AS days FROM cuts GROUP BY ALL HAVING count(*) >= 3
), intersections AS (
    SELECT platform, days AS shared FROM habits
    UNION
    SELECT platform, list_sort(list_intersect(shared, days)) FROM intersections JOIN habits USING (platform)
    WHERE len(list_intersect(shared, days)) >= 3
), members AS (
    SELECT *, count(*) OVER (PARTITION BY platform, shared) AS sellers
    FROM intersections JOIN habits USING (platform)
    WHERE list_has_all(days, shared) AND 100 * len(shared) >= 60 * len(days)
), further_days AS (
    SELECT platform, shared FROM (SELECT *, unnest(days) AS day FROM members)
    WHERE NOT list_contains(shared, day)
    GROUP BY platform, shared, day, sellers
    HAVING count(*) = sellers
)
SELECT platform, array_to_string(shared, ',') AS cut_dates, len(shared)::INT AS shared_days, sellers, seller_id,
       len(days)::INT AS own_days
FROM members ANTI JOIN further_days USING (platform, shared)
WHERE sellers >= 3
