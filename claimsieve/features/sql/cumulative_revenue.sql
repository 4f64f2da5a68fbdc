SELECT provider_id,
       month(treatment_date)::INTEGER AS month_no,
       sum(paid_amt)::DECIMAL(28, 2) AS revenue,
       (sum(revenue) OVER (PARTITION BY provider_id ORDER BY month_no))::DECIMAL(28, 2) AS running_revenue,
       running_revenue::DOUBLE / month_no AS slope
FROM claims
WHERE provider_id IS NOT NULL AND treatment_date IS NOT NULL AND paid_amt IS NOT NULL
GROUP BY provider_id, month_no
