-- uses: normalize_listings
WITH placed AS (
    SELECT n.*,
           row_number() OVER (PARTITION BY n.date, n.platform, item_id ORDER BY priority, page, pos, file_name) AS place
    FROM normalize_listings n JOIN payload_target_join USING (file_name)
), buckets AS (
    SELECT date, platform, item_id, sum(seen)::BIGINT AS sightings,
           string_agg(query_bucket, ',' ORDER BY first_place) AS all_buckets
    FROM (SELECT date, platform, item_id, query_bucket, count(*) AS seen, min(place) AS first_place
          FROM placed GROUP BY ALL)
    GROUP BY ALL
)
SELECT placed.* EXCLUDE (place) REPLACE (all_buckets AS query_bucket), sightings
FROM placed JOIN buckets USING (date, platform, item_id)
WHERE place = 1
