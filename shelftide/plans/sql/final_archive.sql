-- uses: triaged_responses
WITH fetched AS (
    SELECT concat_ws('-', run_date, platform, array_to_string(
               [coalesce(nullif(regexp_replace(part, '[^\w\x{0E01}-\x{0E59}-]+', '_', 'g')[:40], ''), 'x')
                FOR part IN [@CLEAN(slug), @CLEAN(query)]], '-'), 'p' || page || '.json.gz') AS file_name,
           body, fetched_at AS landed_at, response_id
    FROM triaged_responses
    WHERE verdict = 'ok'
)
SELECT file_name, body, landed_at FROM (FROM fetched UNION ALL BY NAME FROM payload_files)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, response_id DESC NULLS LAST) = 1
