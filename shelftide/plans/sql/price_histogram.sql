-- uses: latest
WITH prices AS (
    SELECT @SCALED(promo_price) * 100 AS price FROM latest WHERE promo_price IS NOT NULL
), ends AS (
    SELECT quantile_cont(price, 0.02)::HUGEINT AS low, quantile_cont(price, 0.98)::HUGEINT AS high
    FROM prices
    HAVING count(*) >= 5
), bins AS (
    SELECT *, if(low = high, low - 500000, low) AS start, if(low = high, 1000000, high - low) AS width,
           unnest(range(1, 13))::INT AS bin
    FROM ends
)
SELECT bin,
       round_even((12 * start + (bin - 1) * width) / 12000000, 0)::BIGINT AS lower_edge,
       round_even((12 * start + bin * width) / 12000000, 0)::BIGINT AS upper_edge,
       (SELECT count(*) FROM prices
        WHERE 12 * (least(greatest(price, low), high) - start) >= (bin - 1) * width
          AND (12 * (least(greatest(price, low), high) - start) < bin * width OR bin = 12)) AS listings
FROM bins
