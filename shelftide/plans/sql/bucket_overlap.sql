-- uses: kept_rows
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY platform, bucket) AS found
    FROM (SELECT platform, src_seq, unnest(list_distinct(query_bucket)) AS bucket FROM kept_rows)
)
SELECT a.platform, a.bucket AS bucket_a, b.bucket AS bucket_b, count(*) AS shared, a.found AS found_a,
       b.found AS found_b, count(*) / (a.found + b.found - count(*)) AS overlap
FROM members a JOIN members b ON a.src_seq = b.src_seq AND a.bucket < b.bucket
GROUP BY a.platform, a.bucket, b.bucket, a.found, b.found
