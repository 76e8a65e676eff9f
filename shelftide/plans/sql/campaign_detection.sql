-- uses: matched_cohort
SELECT cut.platform, cut.date AS start_date, cut.cohort, cut.falling, rebound.date AS close_date, rebound.rising,
       (rebound.date - cut.date)::INT AS days
FROM (FROM matched_cohort WHERE falling >= 3 AND 10 * falling >= cohort) cut
ASOF LEFT JOIN (FROM matched_cohort WHERE rising >= 3 AND 10 * rising >= cohort) rebound
    ON cut.platform = rebound.platform AND cut.date < rebound.date
