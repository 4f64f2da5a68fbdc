SELECT provider_id,
       count(*) FILTER (extra) AS n_extra,
       (sum(paid_amt) FILTER (extra))::DECIMAL(28, 2) AS extra_paid,
       count(DISTINCT (member_id, treatment_date)) FILTER (extra) AS n_visits,
       n_extra / count(*) AS extra_share
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY provider_id, member_id, treatment_date, procedure_code, paid_amt) > 1 AS extra
    FROM claims
    WHERE provider_id IS NOT NULL AND member_id IS NOT NULL AND treatment_date IS NOT NULL
      AND procedure_code IS NOT NULL AND paid_amt > 0
)
GROUP BY provider_id
HAVING n_extra > 0
