-- uses: history_build
SELECT * FROM history_build WHERE NOT is_sponsored
