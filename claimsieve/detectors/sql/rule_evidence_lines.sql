-- uses: claim_features, pair_visits, periodic_dates, weekends_holidays
SELECT claims.*, 'pair' AS reason
FROM claims JOIN pair_visits USING (provider_id, member_id, treatment_date)
WHERE procedure_code IN ('H1', 'I1')
UNION ALL
SELECT claims.*, 'periodic'
FROM claims JOIN periodic_dates USING (provider_id, member_id)
WHERE procedure_code LIKE 'B%' AND treatment_date > dates[2]
UNION ALL
SELECT member_id, provider_id, procedure_code, paid_amt,
       treatment_date, billing_date, prov_specialism, billing_party, 'off_day'
FROM claim_features JOIN weekends_holidays USING (provider_id)
WHERE is_off_day AND paid_amt IS NOT NULL
