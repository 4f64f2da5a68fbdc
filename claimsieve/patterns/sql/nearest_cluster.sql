-- uses: pca_project, cluster_profiles
SELECT provider_id, cluster_id AS nearest_id, distance, distance / nullif(3 * radius, 0) AS relative_distance
FROM pca_project
JOIN LATERAL (
    SELECT cluster_id, radius, list_distance([pc1, pc2, pc3], [centre1, centre2, centre3]) AS distance
    FROM cluster_profiles ORDER BY distance, cluster_id LIMIT 1
) ON true
