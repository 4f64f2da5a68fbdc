SELECT provider_id, procedure_code,
       sum(paid_amt)::DECIMAL(28, 2) AS revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY provider_id), 0)::DOUBLE AS share
FROM claims
WHERE provider_id IS NOT NULL AND procedure_code IS NOT NULL AND paid_amt IS NOT NULL
GROUP BY provider_id, procedure_code
QUALIFY share IS NOT NULL
