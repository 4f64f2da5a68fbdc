-- uses: standard_totals
SELECT *, row_number() OVER (ORDER BY round(total_score, 8) DESC, provider_id) AS risk_rank
FROM standard_totals
