-- uses: pca_project, standardize
WITH points AS (
    SELECT 'scaled' AS space, provider_id, [z1, z2, z3] AS x FROM standardize
    UNION ALL
    SELECT 'plain', provider_id, [pc1, pc2] FROM pca_project
)
SELECT space, a.provider_id, b.provider_id AS other_id, list_distance(a.x, b.x) AS distance
FROM points a JOIN points b USING (space)
