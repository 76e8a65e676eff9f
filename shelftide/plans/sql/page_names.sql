WITH split AS (
    SELECT file_name, body,
           regexp_extract(file_name, '(?s)^(\d{4}-\d\d-\d\d)-([^-]+)-(.+)-p(\d{1,9})\.json\.gz$',
                          ['date', 'platform', 'token', 'page']) AS part
    FROM payload_files
)
SELECT file_name, body, try_cast(part.date AS DATE) AS date, if(date IS NULL, NULL, part.platform) AS platform,
       if(date IS NULL, NULL, part.token) AS file_token, if(date IS NULL, NULL, try_cast(part.page AS INT)) AS page
FROM split
