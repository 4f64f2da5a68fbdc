WITH winners AS (
    SELECT * FROM visit_corrections
    WHERE provider_id IS NOT NULL AND member_id IS NOT NULL AND treatment_date IS NOT NULL
      AND new_lines IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY provider_id, member_id, treatment_date ORDER BY received_at DESC, correction_id DESC) = 1
)
SELECT * FROM claims ANTI JOIN winners USING (provider_id, member_id, treatment_date)
UNION ALL
SELECT member_id, provider_id, line.procedure_code, line.paid_amt,
       treatment_date, billing_date, prov_specialism, billing_party
FROM (SELECT *, unnest(new_lines) AS line FROM winners)
WHERE line IS NOT NULL
