-- The raw rows with the `new_snapshots`, which the using statement names, in place of their dates and platforms.
SELECT * FROM snapshot_rows ANTI JOIN new_snapshots USING (date, platform)
UNION ALL BY NAME
SELECT * REPLACE ([platform_category_ids] AS platform_category_ids, [query_bucket] AS query_bucket),
       (SELECT coalesce(max(src_seq), 0)::HUGEINT FROM snapshot_rows)
           + row_number() OVER (ORDER BY date, platform, item_id) AS src_seq
FROM new_snapshots
