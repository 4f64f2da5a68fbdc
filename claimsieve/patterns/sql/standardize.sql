-- uses: pca_project
SELECT provider_id,
       coalesce((pc1 - avg(pc1) OVER ()) / nullif(stddev_pop(pc1) OVER (), 0), 0) AS z1,
       coalesce((pc2 - avg(pc2) OVER ()) / nullif(stddev_pop(pc2) OVER (), 0), 0) AS z2,
       coalesce((pc3 - avg(pc3) OVER ()) / nullif(stddev_pop(pc3) OVER (), 0), 0) AS z3
FROM pca_project
