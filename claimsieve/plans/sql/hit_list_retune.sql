-- uses: finite_hits, periodic_often, cost_per_member_options
SELECT * FROM finite_hits WHERE model <> 'Costs per patient'
UNION ALL
SELECT * FROM periodic_often
UNION ALL
SELECT provider_id, 'Costs per patient', score, monetary, 1
FROM cost_per_member_options
WHERE peer_grouping = 'specialism' AND outlier_rule = 'iqr'
