-- uses: payload_items
WITH stripped AS (SELECT *, @STRIP(rating_score) AS score FROM payload_items),
numbers AS (SELECT *, try_cast(regexp_extract(@DIGITS(score), '^[-+.\deE]+$') AS DOUBLE) AS stars FROM stripped)
SELECT file_name, pos, rating_score, if(stars > 0 AND stars <= 5, round_even(stars * 100, 0) / 100, NULL) AS rating
FROM numbers
