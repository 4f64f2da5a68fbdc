-- uses: total_score
SELECT * FROM total_score
