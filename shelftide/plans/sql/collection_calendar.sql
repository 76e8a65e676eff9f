-- uses: history
SELECT date, lag(date) OVER (ORDER BY date) AS prev_date, (date - lag(date) OVER (ORDER BY date))::INT AS gap_days,
       (row_number() OVER (ORDER BY date DESC))::INT AS recency, recency <= 90 AS in_window,
       count(DISTINCT platform) AS platforms
FROM history
GROUP BY date
