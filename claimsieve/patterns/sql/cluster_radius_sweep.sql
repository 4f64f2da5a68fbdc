-- uses: density_labels
SELECT space, eps,
       count(DISTINCT root) AS n_clusters,
       count(*) FILTER (point_kind = 'core') AS n_core,
       count(*) FILTER (point_kind = 'border') AS n_border,
       count(*) FILTER (point_kind = 'noise') AS n_noise,
       max(cores) AS largest_core
FROM (
    SELECT *, count(*) FILTER (point_kind = 'core') OVER (PARTITION BY space, eps, root) AS cores
    FROM density_labels
)
GROUP BY space, eps
