-- uses: payload_items
SELECT file_name, pos, review,
       coalesce(try_cast(replace(regexp_extract(@DIGITS(review), '\d[\d,]*'), ',', '') AS BIGINT), 0) AS review_count
FROM payload_items
