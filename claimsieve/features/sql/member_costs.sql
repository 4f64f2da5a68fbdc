SELECT provider_id,
       count(DISTINCT member_id) AS n_members,
       sum(paid_amt)::DECIMAL(28, 2) AS total_paid,
       total_paid::DOUBLE / n_members AS cost_per_member
FROM claims
WHERE provider_id IS NOT NULL AND member_id IS NOT NULL AND paid_amt IS NOT NULL
GROUP BY provider_id
