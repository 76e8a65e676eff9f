-- uses: triaged_responses
SELECT response_id, collector_id, run_date, platform, verdict, len(items)::INT AS items FROM triaged_responses
