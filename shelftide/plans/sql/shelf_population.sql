-- uses: observed_rows
WITH listings AS (
    SELECT platform, arg_max(subcategory, date) FILTER (@HAS_TEXT(subcategory)) AS subcategory, list(date) AS dates,
           min(date) AS first_date, max(date) AS last_date
    FROM observed_rows
    GROUP BY platform, item_id
), counts AS (
    SELECT date, platform, subcategory, count(*) FILTER (caught) AS seen,
           count(*) FILTER (caught AND first_date < date) AS seen_before,
           count(*) FILTER (caught AND last_date > date) AS seen_again,
           count(*) FILTER (NOT caught AND date BETWEEN first_date AND last_date) AS missed
    FROM (SELECT *, list_contains(dates, date) AS caught
          FROM listings JOIN (SELECT DISTINCT platform, date FROM observed_rows) USING (platform))
    WHERE subcategory IS NOT NULL
    GROUP BY date, platform, subcategory
    HAVING date BETWEEN min(first_date) AND max(last_date)
), sizes AS (
    SELECT *, seen_before + (seen + 1) * missed / (seen_again + 1) AS marked, marked - seen_before + seen AS released,
           if(seen_before > 0 AND seen_again > 0,
              greatest((seen + 1) * marked / (seen_before + 1), seen + missed), NULL) AS population
    FROM counts
), rates AS (
    SELECT *, if(seen_again > 0 AND lead(seen_again) OVER w > 0, lead(marked) OVER w / released, NULL) AS survival,
           lead(population) OVER w AS next_population
    FROM sizes
    WINDOW w AS (PARTITION BY platform, subcategory ORDER BY date)
)
SELECT date, platform, subcategory, seen, seen_before, seen_again, missed, population,
       if(population IS NULL, NULL, sqrt(greatest(population * (population - seen) * (
           released / marked * (1 / seen_again - 1 / seen) + (population - marked) / population / seen_before), 0)))
           AS population_se,
       survival, next_population - survival * population AS arrivals
FROM rates
