-- uses: triaged_responses, active_targets
SELECT response_id::TEXT AS file_name, body, 'matched' AS status, run_date AS date, r.platform,
       coalesce(category, '') AS category, coalesce(subcategory, '') AS subcategory,
       r.slug || '|' || r.query AS bucket, collector_id, response_id
FROM triaged_responses r
LEFT JOIN active_targets t ON t.platform = lower(r.platform) AND t.slug = r.slug AND t.query = r.query
WHERE verdict = 'ok'
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY priority) = 1
