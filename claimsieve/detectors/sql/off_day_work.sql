-- uses: claim_features
SELECT provider_id, avg(is_off_day::INTEGER) AS share, (sum(paid_amt) FILTER (is_off_day))::DOUBLE AS paid
FROM claim_features
WHERE provider_id IS NOT NULL AND treatment_date IS NOT NULL AND paid_amt IS NOT NULL
GROUP BY provider_id
HAVING bool_or(is_off_day)
