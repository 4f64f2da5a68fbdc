SELECT prov_specialism, substr(procedure_code, 1, 1) AS family, count(*) AS n_lines
FROM claims
WHERE prov_specialism IS NOT NULL AND procedure_code IS NOT NULL
GROUP BY ALL
