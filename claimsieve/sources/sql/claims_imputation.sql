WITH own_rates AS (
    SELECT provider_id, procedure_code, list(paid_amt ORDER BY paid_amt)[(count(*) + 1) // 2] AS own_rate
    FROM claims WHERE paid_amt > 0 GROUP BY provider_id, procedure_code
),
code_rates AS (
    SELECT procedure_code, list(paid_amt ORDER BY paid_amt)[(count(*) + 1) // 2] AS code_rate
    FROM claims WHERE paid_amt > 0 GROUP BY procedure_code
),
specialisms AS (
    SELECT provider_id, prov_specialism AS usual
    FROM claims WHERE prov_specialism IS NOT NULL GROUP BY provider_id, prov_specialism
    QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY count(*) DESC, prov_specialism) = 1
)
SELECT member_id, provider_id, procedure_code,
       coalesce(c.paid_amt, list_price, own_rate, code_rate) AS paid_amt, treatment_date, billing_date,
       coalesce(c.prov_specialism, usual) AS prov_specialism, billing_party,
       CASE WHEN c.paid_amt IS NOT NULL THEN 'given'
            WHEN list_price IS NOT NULL THEN 'tariff'
            WHEN own_rate IS NOT NULL THEN 'provider'
            WHEN code_rate IS NOT NULL THEN 'code'
            ELSE 'missing' END AS amount_source,
       CASE WHEN c.prov_specialism IS NOT NULL THEN 'given'
            WHEN usual IS NOT NULL THEN 'provider'
            ELSE 'missing' END AS specialism_source
FROM claims c
LEFT JOIN tariff USING (procedure_code)
LEFT JOIN own_rates USING (provider_id, procedure_code)
LEFT JOIN code_rates USING (procedure_code)
LEFT JOIN specialisms USING (provider_id)
