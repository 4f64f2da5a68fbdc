-- uses: claim_features
SELECT provider_id, date_trunc('month', treatment_date)::DATE AS month_start,
       count(*) AS n_lines, sum(paid_amt)::DECIMAL(28, 2) AS revenue,
       count(*) FILTER (is_off_day) AS off_day_lines, sum(off_day_amt)::DECIMAL(28, 2) AS off_day_paid
FROM claim_features
WHERE provider_id IS NOT NULL AND treatment_date IS NOT NULL AND paid_amt IS NOT NULL
GROUP BY provider_id, month_start
