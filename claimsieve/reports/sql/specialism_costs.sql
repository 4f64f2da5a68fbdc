SELECT prov_specialism, provider_id, sum(paid_amt)::DOUBLE / count(DISTINCT member_id) AS cost
FROM claims
WHERE provider_id IS NOT NULL AND member_id IS NOT NULL AND paid_amt IS NOT NULL
  AND prov_specialism IS NOT NULL
GROUP BY prov_specialism, provider_id
