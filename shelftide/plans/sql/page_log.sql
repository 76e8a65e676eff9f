WITH pages AS (
    SELECT file_name, if(json_valid(body), body, NULL)::JSON AS doc, coalesce(json_type(doc) = 'OBJECT', false) AS ok,
           [try_cast(replace(regexp_extract(@DIGITS(figure), '\d[\d,]*'), ',', '') AS BIGINT)
            FOR figure IN json_extract_string(json_extract(doc, 'mainInfo'), ['totalResults', 'pageSize', 'page'])]
               AS figures
    FROM payload_files
)
SELECT file_name, coalesce(json_array_length(doc, '$.mods.listItems'), 0)::INT AS items, figures[1] AS total_results,
       if(ok, coalesce(nullif(figures[2], 0), 40), NULL) AS page_size,
       if(ok, coalesce(nullif(figures[3], 0), 1), NULL) AS page,
       CASE WHEN NOT ok THEN 'payload was not a JSON object' WHEN items > 0 THEN 'ok'
            ELSE coalesce(nullif(doc->>'$.mainInfo.errorMsg', ''), 'no listItems in payload') END AS note,
       items < page_size AS is_last_page
FROM pages
