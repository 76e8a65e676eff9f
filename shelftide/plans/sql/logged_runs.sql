-- uses: triaged_responses
SELECT collector_id, run_date, platform, count(*) AS requests, last(verdict ORDER BY response_id) = 'blocked' AS walled
FROM triaged_responses
GROUP BY ALL
