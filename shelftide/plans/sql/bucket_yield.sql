-- uses: merged_listings
SELECT file_name, date, platform, priority, bucket, page,
       (SELECT count(*) FROM normalize_listings n WHERE n.file_name = p.file_name) AS rows_seen,
       (SELECT count(*) FROM merged_listings m WHERE m.file_name = p.file_name) AS new_listings
FROM payload_target_join p
WHERE status = 'matched'
