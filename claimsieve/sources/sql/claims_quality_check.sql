WITH checks AS (
    SELECT member_id IS NULL AS null_member_id,
           provider_id IS NULL AS null_provider_id,
           procedure_code IS NULL AS null_procedure_code,
           paid_amt IS NULL AS null_paid_amt,
           treatment_date IS NULL AS null_treatment_date,
           billing_date IS NULL AS null_billing_date,
           prov_specialism IS NULL AS null_prov_specialism,
           billing_party IS NULL AS null_billing_party,
           procedure_code IS NOT NULL
               AND procedure_code NOT IN (SELECT procedure_code FROM tariff) AS unlisted_code,
           paid_amt <= 0 AS amount_not_positive,
           year(treatment_date) <> 2016 AS outside_year,
           billing_date < treatment_date AS billed_before_treatment,
           prov_specialism NOT IN (1, 2, 3) AS unknown_specialism,
           billing_party NOT IN ('Provider', 'Patient') AS unknown_party
    FROM claims
),
counts AS (
    SELECT count(nullif(COLUMNS(*), false))
    FROM (SELECT *, list_bool_or([*COLUMNS(*)]) AS "any" FROM checks)
)
SELECT * FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE n_failed)
