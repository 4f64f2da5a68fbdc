-- uses: claim_features
WITH periods AS (
    SELECT provider_id, period_no, count(*) AS n_lines, sum(paid_amt) AS paid
    FROM claim_features
    WHERE provider_id IS NOT NULL AND treatment_date IS NOT NULL AND paid_amt IS NOT NULL
    GROUP BY provider_id, period_no
)
SELECT provider_id, period_no, n_lines,
       paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY provider_id), 0)::DOUBLE AS own_share,
       (sum(paid) OVER (PARTITION BY period_no))::DOUBLE
           / nullif(sum(paid) OVER (), 0)::DOUBLE AS population_share,
       1 / sqrt(n_lines) AS uncertainty,
       (own_share - population_share) / nullif(population_share, 0) / uncertainty AS deviation
FROM periods
