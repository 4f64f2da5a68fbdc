SELECT provider_id, prov_specialism,
       count(*) AS n_lines,
       count(*) OVER (PARTITION BY provider_id) AS n_specialisms
FROM claims
WHERE provider_id IS NOT NULL AND prov_specialism IS NOT NULL
GROUP BY provider_id, prov_specialism
