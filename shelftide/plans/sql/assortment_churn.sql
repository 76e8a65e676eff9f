-- uses: collection_calendar
WITH earlier AS (
    SELECT c.date, platform, item_id, h.date AS seen_on
    FROM history h JOIN collection_calendar c ON c.prev_date = h.date
)
SELECT date, platform, max(seen_on) AS prev_date, count(status) AS listings, count(seen_on) AS prev_listings,
       count(*) FILTER (status IS NULL) AS departures, count(*) FILTER (seen_on IS NULL) AS arrivals,
       count(*) FILTER (status = 'new') AS never_seen, count(*) FILTER (seen_on IS NULL AND status <> 'new') AS returned
FROM history FULL JOIN earlier USING (date, platform, item_id)
GROUP BY date, platform
HAVING listings > 0 AND prev_listings > 0
