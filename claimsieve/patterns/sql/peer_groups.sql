-- uses: grouped_lines, dbscan
SELECT peer_grouping, provider_id, peer_group FROM grouped_lines
UNION
SELECT 'learned', provider_id, cluster_id FROM dbscan WHERE cluster_id >= 0
