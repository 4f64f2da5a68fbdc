SELECT provider_id, member_id, list_sort(list(DISTINCT treatment_date)) AS dates
FROM claims
WHERE provider_id IS NOT NULL AND member_id IS NOT NULL AND treatment_date IS NOT NULL
  AND procedure_code LIKE 'B%'
GROUP BY provider_id, member_id
