-- uses: pca_project, dbscan, billing_pattern, provider_specialisms
SELECT provider_id, prov_specialism, pc1, pc2, pc3, cluster_id, cluster_id = -1 AS is_outlier, score
FROM pca_project
JOIN dbscan USING (provider_id)
LEFT JOIN billing_pattern USING (provider_id)
LEFT JOIN (
    SELECT provider_id, first(prov_specialism ORDER BY n_lines DESC, prov_specialism) AS prov_specialism
    FROM provider_specialisms GROUP BY provider_id
) USING (provider_id)
