-- uses: brand_daily, leaderboards
SELECT date, brand_name, l.rank::INT AS latest_rank, b.* EXCLUDE (date, brand_name)
FROM brand_daily b JOIN leaderboards l ON l.board = 'brands' AND l.name = b.brand_name AND l.rank <= 8
