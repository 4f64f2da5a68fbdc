-- uses: billing_due_date
SELECT provider_id, billing_date,
       count(*) FILTER (billing_date < due_date) AS n_early,
       count(*) FILTER (billing_date > due_date) AS n_late,
       count(DISTINCT member_id) AS n_members,
       coalesce(sum(paid_amt), 0)::DECIMAL(28, 2) AS total_paid
FROM billing_due_date
WHERE billing_date <> due_date
GROUP BY provider_id, billing_date
