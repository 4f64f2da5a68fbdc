-- uses: dbscan, nearest_cluster
SELECT provider_id, 'Billing pattern' AS model,
       relative_distance AS score, 0::DOUBLE AS monetary, 0.5::DOUBLE AS weight
FROM dbscan JOIN nearest_cluster USING (provider_id)
WHERE cluster_id = -1
