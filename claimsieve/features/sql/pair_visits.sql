SELECT provider_id, member_id, treatment_date
FROM claims
WHERE provider_id IS NOT NULL AND member_id IS NOT NULL AND treatment_date IS NOT NULL
  AND procedure_code = 'H1'
INTERSECT
SELECT provider_id, member_id, treatment_date FROM claims WHERE procedure_code = 'I1'
