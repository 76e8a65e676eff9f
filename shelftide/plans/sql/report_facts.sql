-- uses: freshness, lapsed_platforms, excluded_platforms
SELECT DATE '2025-04-22' AS today, 'THB' AS currency,
       (SELECT string_agg(date::TEXT, ', ' ORDER BY date) FROM collection_calendar) AS dates, latest_date, days_old,
       (SELECT coalesce(string_agg(platform, ', ' ORDER BY platform), '') FROM lapsed_platforms) AS lapsed_platforms,
       (SELECT coalesce(string_agg(platform, ', ' ORDER BY platform), '') FROM excluded_platforms) AS excluded_platforms
FROM freshness
