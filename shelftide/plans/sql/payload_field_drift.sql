-- uses: page_items, page_names
WITH objects AS (
    SELECT date, platform, json_keys(item) AS fields
    FROM page_items JOIN page_names USING (file_name)
    WHERE date IS NOT NULL AND json_type(item) = 'OBJECT'
), shares AS (
    SELECT date, platform, field, count(*) AS items, count(*) FILTER (list_contains(fields, field)) AS present
    FROM objects JOIN (SELECT DISTINCT platform, unnest(fields) AS field FROM objects) USING (platform)
    GROUP BY ALL
)
SELECT *, coalesce(round(abs(present / items - lag(present / items) OVER (PARTITION BY platform, field ORDER BY date)),
                         14) >= 0.5, false) AS drifted
FROM shares
