-- uses: claims_correction_merge
SELECT provider_id,
       earlier.total_score AS score_before, earlier.risk_rank AS rank_before,
       later.total_score AS score_after, later.risk_rank AS rank_after,
       CASE WHEN rank_before IS NULL THEN 'new'
            WHEN rank_after IS NULL THEN 'dropped'
            WHEN rank_after < rank_before THEN 'up'
            WHEN rank_after > rank_before THEN 'down'
            ELSE 'same' END AS movement
FROM ({{hybrid_risk_ranking}}) earlier
FULL JOIN (
    WITH claims AS (SELECT * FROM claims_correction_merge) SELECT * FROM ({{hybrid_risk_ranking}})
) later USING (provider_id)
