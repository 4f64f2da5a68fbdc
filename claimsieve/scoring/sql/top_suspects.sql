-- uses: total_score
SELECT row_number() OVER (ORDER BY round(total_score, 8) DESC, provider_id) AS risk_rank,
       provider_id, total_score, monetary, n_flags
FROM total_score
QUALIFY risk_rank <= 5
