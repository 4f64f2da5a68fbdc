WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY provider_id, member_id, treatment_date, procedure_code, paid_amt
        ORDER BY billing_date NULLS LAST, prov_specialism NULLS LAST, billing_party NULLS LAST) AS place
    FROM claims
)
SELECT own.* EXCLUDE (place),
       if(partner.place IS NULL, if(own.paid_amt < 0, 'repayment', 'standing'),
          if(own.paid_amt < 0, 'reversal', 'cancelled')) AS status,
       partner.billing_date AS partner_billing_date
FROM numbered own
LEFT JOIN (SELECT * FROM numbered WHERE paid_amt <> 0) partner
    ON partner.provider_id = own.provider_id AND partner.member_id = own.member_id
   AND partner.treatment_date = own.treatment_date AND partner.procedure_code = own.procedure_code
   AND partner.paid_amt = -own.paid_amt AND partner.place = own.place
