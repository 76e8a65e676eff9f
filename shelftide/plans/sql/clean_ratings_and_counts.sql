-- uses: clean_ratings, clean_counts
SELECT file_name, pos, rating, review_count FROM clean_ratings JOIN clean_counts USING (file_name, pos)
