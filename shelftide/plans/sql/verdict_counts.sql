-- uses: triaged_responses
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, platform, transport, count(*) AS responses,
       count(*) FILTER (verdict = 'ok') AS ok, count(*) FILTER (verdict = 'blocked') AS blocked,
       count(*) FILTER (verdict NOT IN ('ok', 'blocked')) AS failed
FROM triaged_responses
GROUP BY ALL
