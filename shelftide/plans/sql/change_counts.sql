-- uses: price_changes
SELECT status, count(*) AS listings, (SELECT count(*) FROM price_changes) AS changes_total,
       (SELECT least(count(*), 400) FROM price_changes) AS changes_shown
FROM price_changes
GROUP BY status
