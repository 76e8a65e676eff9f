-- uses: payload_items, sweep_coverage
WITH seen AS (
    SELECT DISTINCT date, platform, @CLEAN(i.item_id) AS item_id, priority
    FROM payload_items i JOIN payload_target_join USING (file_name)
    WHERE status = 'matched' AND @CLEAN(i.item_id) <> ''
), steps AS (
    SELECT date, platform, lag(date) OVER (PARTITION BY platform ORDER BY date) AS prev_date
    FROM (SELECT DISTINCT date, platform FROM seen)
), departed AS (
    SELECT * FROM steps JOIN (SELECT * RENAME (date AS prev_date) FROM seen) USING (platform, prev_date)
    ANTI JOIN seen USING (date, platform, item_id)
), causes AS (
    SELECT date, platform, item_id, prev_date, count(*) AS targets,
           count(*) FILTER (outcome = 'exhausted') AS exhausted_targets,
           count(*) FILTER (status <> 'complete') AS cut_targets,
           CASE WHEN exhausted_targets > 0 THEN 'left_results' WHEN cut_targets > 0 THEN 'sweep_cut_short'
                ELSE 'page_limit' END AS cause
    FROM departed JOIN sweep_coverage USING (date, platform, priority)
    GROUP BY date, platform, item_id, prev_date
)
SELECT *, (SELECT min(s.date) FROM seen s WHERE s.platform = c.platform AND s.item_id = c.item_id AND s.date > c.date)
              AS returned_on
FROM causes c
