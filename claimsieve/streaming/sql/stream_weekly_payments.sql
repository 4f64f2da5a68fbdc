SELECT treatment_date + ((10 - isodow(treatment_date)) % 7)::INTEGER AS week_end, prov_specialism,
       count(*) AS n_lines, sum(paid_amt)::DECIMAL(28, 2) AS total_paid,
       total_paid::DOUBLE / 5 AS per_working_day
FROM claims
WHERE treatment_date IS NOT NULL AND paid_amt IS NOT NULL AND prov_specialism IS NOT NULL
GROUP BY week_end, prov_specialism
