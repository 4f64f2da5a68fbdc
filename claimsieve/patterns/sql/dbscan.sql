-- uses: density_labels
SELECT provider_id,
       if(root IS NULL, -1, dense_rank() OVER (ORDER BY root NULLS LAST) - 1)::INTEGER AS cluster_id,
       point_kind
FROM density_labels
WHERE space = 'scaled' AND eps = 0.5
