-- uses: delivered_lines
SELECT file_id, line_no,
       v[1]::BIGINT AS member_id, v[2]::BIGINT AS provider_id, v[3] AS procedure_code,
       v[4]::DECIMAL(18, 2) AS paid_amt, v[5]::DATE AS treatment_date, v[6]::DATE AS billing_date,
       v[7]::INTEGER AS prov_specialism, v[8] AS billing_party
FROM delivered_lines
WHERE outcome = 'accepted'
