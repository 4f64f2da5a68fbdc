SELECT treatment_date, count(*) AS n_lines, sum(paid_amt)::DECIMAL(28, 2) AS total_paid
FROM claims
WHERE treatment_date IS NOT NULL AND paid_amt IS NOT NULL
GROUP BY treatment_date
