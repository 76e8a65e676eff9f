WITH lists AS (
    SELECT file_name, json_extract(if(json_valid(body), body, NULL), '$.mods.listItems[*]') AS items FROM payload_files
), entries AS (
    SELECT file_name, (generate_subscripts(items, 1) - 1)::INT AS pos, unnest(items) AS item FROM lists
)
SELECT file_name, pos, json_merge_patch(item, json_object(
           'name', coalesce(item->>'name', item->>'cardTitle'),
           'price', coalesce(item->>'price', item->>'$.priceInfo.now'),
           'originalPrice', coalesce(item->>'originalPrice', item->>'$.priceInfo.was'))) AS item
FROM entries
