-- uses: total_score, totals_without_each_model
SELECT omitted_model, provider_id, total_score,
       row_number() OVER (
           PARTITION BY omitted_model ORDER BY round(total_score, 8) DESC, provider_id) AS risk_rank,
       full_rank
FROM totals_without_each_model
JOIN (
    SELECT provider_id, row_number() OVER (ORDER BY round(total_score, 8) DESC, provider_id) AS full_rank
    FROM total_score
) USING (provider_id)
