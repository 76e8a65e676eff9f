-- uses: history_build
SELECT * FROM history_build QUALIFY date = max(date) OVER ()
