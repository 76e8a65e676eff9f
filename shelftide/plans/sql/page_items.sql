WITH lists AS (
    SELECT file_name, json_extract(if(json_valid(body), body, NULL), '$.mods.listItems[*]') AS items FROM payload_files
)
SELECT file_name, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item FROM lists
