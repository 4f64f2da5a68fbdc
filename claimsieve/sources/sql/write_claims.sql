SELECT member_id, provider_id, procedure_code, paid_amt,
       treatment_date, billing_date, prov_specialism, billing_party
FROM claims
