-- uses: observed_rows
WITH readings AS (
    SELECT platform, item_id, date, units_sold, coalesce(units_sold < lag(units_sold) OVER w / 2, true) AS opens
    FROM observed_rows
    WHERE units_sold >= 0
    WINDOW w AS (PARTITION BY platform, item_id ORDER BY date)
), stretches AS (
    SELECT *, sum(opens::INT) OVER (ORDER BY platform, item_id, date) AS stretch FROM readings
), means AS (
    SELECT stretch, a.date AS since, b.date,
           avg(b.units_sold) OVER (PARTITION BY stretch, a.date ORDER BY b.date) AS mean
    FROM stretches a JOIN stretches b USING (stretch)
    WHERE b.date >= a.date
), repaired AS (
    -- The isotonic fit is the greatest, over all earlier starts, of the least mean up to any later end.
    SELECT stretch, date, max(least_mean) AS counter
    FROM (SELECT *, min(mean) OVER (PARTITION BY stretch, since ORDER BY date DESC) AS least_mean FROM means)
    GROUP BY ALL
), spans AS (
    SELECT platform, item_id, date, date - lag(date) OVER w AS days,
           if(opens, NULL, counter - lag(counter) OVER w) AS gain
    FROM stretches JOIN repaired USING (stretch, date)
    WINDOW w AS (PARTITION BY platform, item_id ORDER BY date)
), spread AS (
    SELECT platform, item_id, date - unnest(range(days))::INT AS date, gain / days AS rate FROM spans
)
SELECT platform, item_id, date, if(rate IS NULL, 'reset', 'counter') AS basis,
       coalesce(rate, avg(rate) OVER (PARTITION BY platform, item_id)) AS units
FROM spread
