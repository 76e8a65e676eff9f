-- uses: scoped_rows
SELECT lower(platform) AS platform, bool_or(src_seq IN (SELECT src_seq FROM scoped_rows)) AS kept,
       count(*) AS raw_rows, count(DISTINCT date) AS dates, min(date) AS first_date, max(date) AS last_date
FROM snapshot_rows
GROUP BY 1
