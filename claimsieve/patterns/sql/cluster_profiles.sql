-- uses: pca_project, dbscan
SELECT cluster_id, count(*) AS n_providers,
       avg(pc1) AS centre1, avg(pc2) AS centre2, avg(pc3) AS centre3,
       sqrt(var_pop(pc1) + var_pop(pc2) + var_pop(pc3)) AS radius
FROM pca_project JOIN dbscan USING (provider_id)
WHERE cluster_id >= 0
GROUP BY cluster_id
