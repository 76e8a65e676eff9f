-- uses: clean_prices
SELECT file_name, pos, price AS promo_price, greatest(price, original_price) AS retail_price,
       coalesce(round_even(100 * (retail_price - price) / retail_price * 10, 0) / 10, 0) AS discount_pct
FROM clean_prices
