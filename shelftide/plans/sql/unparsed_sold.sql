-- uses: history
SELECT platform, units_sold_raw, count(*) AS history_rows,
       count(*) FILTER (date = (SELECT max(date) FROM history)) AS latest_rows,
       min(date) AS first_date, max(date) AS last_date
FROM history
WHERE units_sold IS NULL AND @HAS_TEXT(units_sold_raw)
GROUP BY platform, units_sold_raw
