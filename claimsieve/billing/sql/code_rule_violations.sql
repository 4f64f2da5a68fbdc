SELECT rule_id, later.provider_id,
       count(DISTINCT (later.member_id, later.treatment_date)) AS n_visits,
       n_visits / median(n_visits) OVER (PARTITION BY rule_id) AS score,
       (n_visits * unit_loss)::DECIMAL(28, 2) AS monetary
FROM code_rules
JOIN claims later ON later.procedure_code = second_code
JOIN claims earlier ON earlier.procedure_code = first_code
    AND earlier.provider_id = later.provider_id AND earlier.member_id = later.member_id
WHERE later.treatment_date - earlier.treatment_date BETWEEN min_days AND max_days
  AND (first_code <> second_code OR later.treatment_date <> earlier.treatment_date)
GROUP BY rule_id, later.provider_id, unit_loss
