-- uses: scoped_rows
WITH days AS (
    SELECT platform, date, bool_or(loaded_at::DATE <= date) AS heard FROM scoped_rows GROUP BY ALL
), calendar AS (
    SELECT platform, unnest(generate_series(min(date), DATE '2025-04-21', INTERVAL 1 DAY))::DATE AS date
    FROM days
    GROUP BY platform
), silent AS (
    SELECT *, date - (row_number() OVER (PARTITION BY platform ORDER BY date))::INT AS stretch
    FROM calendar LEFT JOIN days USING (platform, date)
    WHERE heard IS NOT TRUE
)
SELECT platform, min(date) AS silent_from, count(*)::INT AS silent_days,
       if(max(date) < DATE '2025-04-21', max(date) + 1, NULL) AS resumed_on, (count(*) - count(heard))::INT AS lost_days
FROM silent
GROUP BY platform, stretch
