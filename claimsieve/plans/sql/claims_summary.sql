SELECT count(*) AS n_lines,
       count(DISTINCT provider_id) AS n_providers,
       count(DISTINCT member_id) AS n_members,
       count(DISTINCT (provider_id, member_id, treatment_date)) FILTER (
           provider_id IS NOT NULL AND member_id IS NOT NULL AND treatment_date IS NOT NULL) AS n_visits,
       coalesce(sum(paid_amt), 0)::DECIMAL(28, 2) AS total_paid,
       min(treatment_date) AS first_treatment,
       max(treatment_date) AS last_treatment
FROM claims
