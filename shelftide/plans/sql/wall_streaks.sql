-- uses: logged_runs
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY collector_id, platform ORDER BY run_date DESC)
              - row_number() OVER (PARTITION BY collector_id, platform, walled ORDER BY run_date DESC) AS island
    FROM logged_runs
)
SELECT collector_id, platform, min(run_date) AS first_date, max(run_date) AS last_date, count(*) AS runs,
       count(*) >= 3 AS is_pattern, island = 0 AS is_open
FROM islands
WHERE walled
GROUP BY collector_id, platform, island
