-- uses: history
WITH days AS (
    SELECT DISTINCT platform, date AS day FROM history
), sightings AS (
    SELECT platform, item_id, date, lead(date) OVER (PARTITION BY platform, item_id ORDER BY date) AS back FROM history
), absences AS (
    SELECT platform, back IS NOT NULL AS closed, count(*) AS length
    FROM sightings JOIN days USING (platform)
    WHERE day > date AND (back IS NULL OR day < back)
    GROUP BY platform, item_id, date, back
), rates AS (
    SELECT platform, missed::INT AS missed, count(*) AS at_risk, count(*) FILTER (length = missed) AS returned,
           returned / at_risk AS return_rate
    FROM (SELECT *, unnest(range(1, length + 1)) AS missed FROM absences)
    WHERE closed OR length > missed
    GROUP BY platform, missed
)
SELECT *, 1 - product(1 - return_rate) OVER (PARTITION BY platform ORDER BY missed) AS returned_share FROM rates
