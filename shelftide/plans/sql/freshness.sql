-- uses: collection_calendar
SELECT (SELECT string_agg(DISTINCT platform, ', ' ORDER BY platform) FROM history) AS platforms,
       count(*) AS date_count, min(date) AS first_date, max(date) AS latest_date, max(prev_date) AS prev_date,
       count(*) > 1 AS has_comparison, (DATE '2025-04-22' - max(date))::INT AS days_old, days_old > 0 AS is_stale
FROM collection_calendar
