-- uses: collect_run, logged_pages as payload_files, logged_pages as page_names, logged_pages as payload_target_join
-- uses: normalize_listings
WITH seen AS (
    SELECT n.*, collector_id, response_id FROM normalize_listings n JOIN logged_pages USING (file_name)
), buckets AS (
    SELECT collector_id, date, platform, item_id, string_agg(query_bucket, ',' ORDER BY first_response) AS all_buckets
    FROM (SELECT collector_id, date, platform, item_id, query_bucket, min(response_id) AS first_response
          FROM seen GROUP BY ALL)
    GROUP BY ALL
), written AS (
    SELECT collector_id, run_date AS date, platform, min(fetched_at) AS collected_at
    FROM collect_run JOIN fetch_responses USING (collector_id, run_date, platform)
    WHERE outcome = 'written'
    GROUP BY ALL
), pooled AS (
    SELECT seen.* EXCLUDE (file_name, pos, collector_id, response_id) REPLACE (all_buckets AS query_bucket),
           collected_at, collector_id
    FROM seen
    JOIN buckets USING (collector_id, date, platform, item_id)
    JOIN written USING (collector_id, date, platform)
    QUALIFY row_number() OVER (PARTITION BY date, platform, item_id
                               ORDER BY collected_at DESC, collector_id DESC, response_id, pos) = 1
)
SELECT *, row_number() OVER (PARTITION BY date, platform ORDER BY subcategory, coalesce(units_sold, 0) DESC, item_id)
              AS position
FROM pooled
